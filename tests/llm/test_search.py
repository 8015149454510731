"""Operators on pairs and sequences against brute force, on small invented rows."""

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import repeats
from aerolake.llm.decontamination import ItemIndex, find_leaks, without_leaks
from aerolake.llm.near_duplicates import near_duplicates, shingle_sets, without_near_duplicates
from aerolake.llm.nearest import top_k, whole_vectors
from aerolake.llm.packing import pack_documents, read_ranks
from aerolake.llm.reputation import RULES, host_reputation, judge_urls
from aerolake.llm.sharding import with_shards

DOCS = "doc_id long, text string, n_bytes string, id string"


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, empty, null and repeated rows."""
    base = words(1, 80)
    edited = base[:40] + ["changed"] + base[41:]
    rows = [(1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()), (4, None), (5, ""), (6, "one two"),
            (7, "x" * 200_000), (8, " ".join(words(2, 30) + base[:20])), (8, " ".join(words(2, 30) + base[:20]))]
    return spark.createDataFrame([(*r, "n", None) for r in rows], DOCS).cache()


def test_first_owners_of_many_fragments():
    rng = random.Random(6)
    passages = ["".join(rng.choices("ab", k=70)).encode() for _ in range(300)]
    fragments = [rng.choice(passages)[rng.randrange(20) :] for _ in range(20_000)]
    documents = np.array(rng.choices(range(1000), k=len(fragments)))
    strings = [[f[i : i + 50] for i in range(len(f) - 49)] for f in fragments]
    first = {}
    for own, document in zip(strings, documents.tolist()):
        for string in own:
            first[string] = min(document, first.get(string, document))
    runs, lengths, firsts = repeats.first_owners(fragments, documents)
    assert np.repeat(firsts, lengths).tolist() == [first[x] for own in strings for x in own]
    assert runs.sum() == len(lengths) and runs.min() > 0


def test_repeats_match_brute_force(docs, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 50_000)
    texts, seen = {}, {}
    for row in docs.collect():
        texts[row["doc_id"]] = (row["text"] or "").encode()
    kept = {}
    for doc_id in sorted(texts):
        text = texts[doc_id]
        gone = np.zeros(len(text), dtype=bool)
        strings = [text[i : i + 50] for i in range(len(text) - 49)]
        for i in [i for i, s in enumerate(strings) if s in seen]:
            gone[i : i + 50] = True
        seen.update(dict.fromkeys(strings))
        kept[doc_id] = bytes(np.frombuffer(text, dtype=np.uint8)[~gone])
    found = repeats.strip_repeats(docs).select("row.doc_id", "kept").collect()
    assert len(found) == docs.count()
    assert all(bytes(r["kept"]) == kept[r["doc_id"]] for r in found)
    assert repeats.without_repeats(docs).columns == docs.columns


def test_near_duplicates_link_edited_copies(docs):
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert [found[i]["class_id"] for i in (1, 2, 3, 4, 5, 6)] == [1, 1, 1, 4, 5, 6]
    assert found[1]["n_links"] == 2 and found[2]["n_links"] == 2 and found[3]["copy_of"] == 1
    assert sorted(r["doc_id"] for r in without_near_duplicates(docs).collect()) == [1, 4, 5, 6, 7, 8, 8]
    assert near_duplicates(docs.limit(0)).count() == 0
    assert len(shingle_sets(["a b", "", "a b c d e f"])[0]) == 3


def test_different_texts_of_one_id_keep_their_links(spark):
    first, second = words(11, 80), words(12, 80)
    rows = [(1, first), (5, [*first, "more"]), (5, second), (6, [*second, "more"])]
    found = near_duplicates(spark.createDataFrame([(i, " ".join(x)) for i, x in rows], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [(1, 1, 1), (5, 1, 1), (5, 5, 1), (6, 5, 1)]


def test_leaks_survive_edits(spark, docs):
    item = words(1, 80)[:20]
    item[7] = "other"
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "one"), (4, " ".join(words(77, 20)))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (8, 1)}
    assert sorted(r["doc_id"] for r in without_leaks(docs, items).collect()) == [4, 5, 6, 7]
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_are_found_however_many_documents_hold_them(spark):
    item = words(5, 20)
    # Made-up edits: every fifth word differs, so fewer than half of the word triples remain.
    edited = " ".join("other" if i % 5 == 4 else word for i, word in enumerate(item))
    docs = spark.createDataFrame([(i, " ".join(words(100 + i, 30)) + " " + edited) for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = find_leaks(docs, items).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(50))
    assert all(r["first_word"] == 30 and r["similarity"] > 0.7 for r in found)
    assert without_leaks(docs, items).count() == 0


def test_top_k_is_exact_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 8]) for i in range(300)]
    rows += [(i, [0.25, 0.25, 0.0, 0.0]) for i in range(300, 500)]
    bad = [(900, None), (901, [None, 1.0]), (902, [float("nan"), 1.0])]
    vectors = whole_vectors(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"))
    found = top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0)).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    for query in range(0, 500, 100):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        assert [(-r["score"], r["vec_id"]) for r in found if r["query_id"] == query] == best


def test_repeated_queries_keep_all_ranks(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "vec_id long, vector array<long>")
    query = vectors.where("vec_id = 3")
    found = top_k(vectors, query.unionAll(query)).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(29, 19, -1))


def test_packing_keeps_every_token_in_order(docs):
    pieces = pack_documents(docs, read_ranks()).toPandas()
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 2048
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all()
    whole = pieces.drop_duplicates("doc_id").set_index("doc_id")["doc_tokens"]
    total = pieces.groupby("doc_id")["length"].sum()
    assert (total.drop(8) == whole.drop(8)).all() and total[8] == 2 * whole[8]


def test_shards_fit_unless_one_row_is_larger(docs):
    shards = with_shards(docs, 1000).groupBy("shard").agg(F.sum("n_bytes").alias("n"), F.count("*").alias("rows")).collect()
    assert sum(r["rows"] for r in shards) == docs.count()
    assert all(r["n"] <= 1000 or r["rows"] == 1 for r in shards)


def test_url_rules_and_reputation(spark):
    seen = [("good.example.org", 1)] * 50 + [("bad.example.org", 0)] * 50
    hosts = host_reputation(spark.createDataFrame(seen, "host string, good int"))
    urls = ["http://A.Example.NET/en/1?x", "http://a.net/", "https://bad.example.org/x", "https://good.example.org#t", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, hosts, RULES).collect()}
    assert found == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("a.net", "/", "net/", "block"),
                     2: ("bad.example.org", "/x", None, "block"), 3: ("good.example.org", "", None, "allow"),
                     4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_rows_without_an_id_are_no_candidates(spark):
    table = spark.createDataFrame([(None, [9.0]), (100, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    vectors = whole_vectors(table)
    assert [r["vec_id"] for r in top_k(vectors, vectors.where("vec_id = 100")).collect()] == [1]


def plain_similarity(text: list[str], item: list[str]) -> float:
    """Best local alignment of two word lists, cell by cell, as a share of the item's best possible score."""
    row, best = [0] * (len(item) + 1), 0
    for word in text:
        new = [0]
        for i, other in enumerate(item):
            new.append(max(0, row[i] + (2 if word == other else -1), row[i + 1] - 1, new[i] - 1))
        row, best = new, max(best, *new)
    return best / (2 * len(item))


def test_leaks_equal_aligning_everything(spark):
    items = [words(i, 32) for i in range(4)]
    edits = {  # made-up edits of a passage
        "every third word changed": lambda x: ["other" if i % 3 == 2 else w for i, w in enumerate(x)],
        "every third word gone": lambda x: [w for i, w in enumerate(x) if i % 3 != 2],
        "a word more after every two": lambda x: [y for i, w in enumerate(x) for y in ([w, "more"] if i % 2 else [w])],
        "every second word changed": lambda x: ["other" if i % 2 else w for i, w in enumerate(x)],
        "the first half": lambda x: x[:16], "fewer than half": lambda x: x[:15],
        "twice": lambda x: [*x[:20], *words(50, 30), *x]}
    texts = [words(60 + i, 25) + edit(item) + words(80 + i, 25) for i, item in enumerate(items) for edit in edits.values()]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    found = find_leaks(docs, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"))
    scores = {(d, i): plain_similarity(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    expected = {k: v for k, v in scores.items() if v >= 0.5}
    assert len(expected) >= 4 * 5
    assert {(r["doc_id"], r["item_id"]): r["similarity"] for r in found.collect()} == pytest.approx(expected)


def test_repetitive_texts_need_little_memory():
    index = ItemIndex.of(np.array([1]), ["a " * 1000])
    tracemalloc.start()
    found = index.copies(["a " * 20_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[["similarity", "first_word", "last_word"]].values.tolist() == [[1.0, 0, 999]]
    assert peak < 1 << 30
