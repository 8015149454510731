"""Collocations against plain counting, on small invented texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from aerolake.llm import phrases
from aerolake.llm.double_array import build
from aerolake.llm.phrases import collocations, frequent_words

SCHEMA = "doc_id long, lang string, text string, n string, phrase string"


def plain(rows):
    counts, found = {}, []
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                count.update(zip(*(words[i:] for i in range(size))))
    for lang, count in counts.items():
        n = sum(a for phrase, a in count.items() if len(phrase) == 1)
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= 100}
        bound = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and count[p[i:j]] == a}
        scored = []
        for phrase in often.keys() - bound:
            score, k = min((1000 * count[phrase] * n // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -count[phrase], " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank + 1, p.decode(), -a, l, r, n, -s) for rank, (s, a, p, l, r) in enumerate(sorted(scored)[:2000])]
    return sorted(found)


@pytest.mark.parametrize("trie_phrases", [100, 250_000])
def test_equals_plain_counts(spark, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    draw = random.Random(4)
    names = ["the", "of", "Straße", "ÉTÉ", "x" * 300, "en", "es", "b-c", "\u00a0x", "日本"]
    rows = [(lang, " ".join(draw.choices(names, range(10, 0, -1), k=60)) + draw.choice(["", ".", "\r\n", "\t! "]))
            for lang in ("en", "es", None) for _ in range(150)]
    rows += [("en", "New york City hall, " * 120), ("en", "a a a a a a " * 60), ("xx", "never often"), ("en", None), ("en", ""), ("en", " ,.")]
    rows += rows[:20]
    table = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], SCHEMA)
    got = sorted(map(tuple, collocations(table).collect()))
    assert got == plain(rows)
    assert ("en", "new york city hall") in {(r[0], r[2]) for r in got} and not any(r[2] == "new york" for r in got)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_stored_few_blocks_to_a_file(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_CHARS", 100)
    kept = []
    monkeypatch.setattr(phrases, "frequent_words", lambda blocks: kept.append(blocks) or frequent_words(blocks))
    table = spark.createDataFrame([(i, "en", "some words " * 20, "x", "y") for i in range(40)], SCHEMA).coalesce(1)
    collocations(table)
    rows = kept[0].groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in rows) == 40 and max(r["count"] for r in rows) <= 8


def test_trie_leads_to_every_phrase():
    draw = np.random.default_rng(0)
    rows = np.minimum(draw.zipf(1.3, (3000, 4)), 200)
    rows[np.arange(4) >= draw.integers(1, 5, 3000)[:, None]] = 0
    rows = np.unique(rows, axis=0)
    trie, states = build(rows, 200)
    at = np.zeros(len(rows), np.int64)
    for step in range(4):
        more = rows[:, step] > 0
        at[more] = trie.step(at[more], rows[more, step])
    assert (at == states).all() and len(np.unique(states)) == len(rows)
    assert (trie.step(states, np.zeros(len(states), np.int64)) == -1).all()
