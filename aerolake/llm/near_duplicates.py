"""Documents whose sets of five-word shingles overlap by a Jaccard similarity of at least 0.8.

Documents with equal sets are joined first, and one stands for all. MinHash bands propose pairs; their MinHash
values are compared a few at a time, and a pair is dropped as soon as it is too unlikely to reach the
threshold. What is left forms candidate groups, inside which every pair is verified on the full sets. Large
groups are compared in blocks: neither pairs nor a whole group ever meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.groups import linked_groups, runs, stored
from aerolake.llm.text import HashedText, mix, text_blocks
from aerolake.sources.tables import read_table

WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 4
HASHES = BANDS * BAND_ROWS
#: Hashes compared between two looks at a pair's chances, and the chance under which it is dropped.
STEP, TOLERANCE = 8, 1e-5
BLOCK_ROWS = 256

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each, and the index of each text's first one.

    Words are runs of letters and digits in lower case. A text of one to four words is one shingle.
    """
    block = HashedText(texts)
    start, end, first = block.words()
    words, count = block.hashes(start, end), np.diff(first)
    text_of = np.repeat(np.arange(len(texts)), count)
    # A text under five words has one shingle, filled up with zeros.
    rank = np.arange(len(words)) - first[text_of]
    begins = np.flatnonzero((rank == 0) | (rank <= count[text_of] - WORDS))
    final = first[text_of[begins] + 1] - 1
    shingles = words[begins]
    for step in range(1, WORDS):
        at = begins + step
        shingles = mix(shingles) + np.where(at <= final, words[np.minimum(at, final)], np.uint64(0))
    shingles, text_of = mix(shingles), text_of[begins]
    order = np.lexsort((shingles, text_of))
    shingles, text_of = shingles[order], text_of[order]
    fresh = np.ones(len(shingles), dtype=bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (text_of[1:] != text_of[:-1])
    return shingles[fresh], np.searchsorted(text_of[fresh], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    rows = np.flatnonzero(np.diff(first))
    values = np.zeros((len(rows), HASHES), dtype=np.uint32)
    for k in range(HASHES):
        mixed = ((shingles ^ _FACTORS[1, k]) * _FACTORS[0, k]) >> np.uint64(32)
        values[:, k] = np.minimum.reduceat(mixed, first[rows]) if len(rows) else 0
    return values


def least_matches() -> list[int]:
    """Matches needed after each step for a pair to keep a fair chance, under a uniform prior."""
    found = []
    for seen in range(STEP, HASHES + 1, STEP):
        chance, matches = 0.0, 0
        for matches in range(seen + 1):
            chance += comb(seen + 1, matches) * SIMILARITY**matches * (1 - SIMILARITY) ** (seen + 1 - matches)
            if chance >= TOLERANCE:
                break
        found.append(matches)
    return found


def promising_pairs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that are never dropped while their MinHash values are compared step by step."""
    a, b = np.triu_indices(len(values), 1)
    matches = np.zeros(len(a), dtype=np.int32)
    for step, least in enumerate(least_matches()):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (values[a, part] == values[b, part]).sum(1, dtype=np.int32)
        alive = matches >= least
        a, b, matches = a[alive], b[alive], matches[alive]
    return a, b


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of every two sets."""
    size = len(sets)
    shingles = np.concatenate(sets)
    owner = np.repeat(np.arange(size), [len(x) for x in sets])
    keys, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((size, size), dtype=np.int64)
    for low in range(0, int(shared.sum()), 1 << 14):
        part = slice(*np.searchsorted(column, [low, low + (1 << 14)]))
        marks = np.zeros((size, min(1 << 14, int(shared.sum()) - low)), dtype=np.float32)
        marks[owner[part], column[part] - low] = 1
        total += (marks @ marks.T).astype(np.int64)
    return total


def _forest(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per row, from it to the first row it reaches through the given links."""
    label = np.arange(size)
    while len(a):
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            break
        label = new
    rows = np.flatnonzero(label != np.arange(size))
    return rows, label[rows]


def _in_blocks(members: DataFrame, group: str) -> DataFrame:
    """Members with the `block` numbers they belong to, so that every two members of a group share a block.

    Groups over 256 members are dealt into parts by a hash; each two parts make a block.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    dealt = members.join(sizes, group).select("*", part.alias("part"), other)
    return dealt.withColumn(
        "block", F.xxhash64(group, F.least("part", "other"), F.greatest("part", "other"))
    ).drop("members", "other").repartition("block").sortWithinPartitions("block", "id")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `class_id`, `copy_of` and `n_links`.

    `class_id` is the smallest id among the documents it is linked to, directly or through others; `copy_of`
    the smallest id with the same shingles; `n_links` counts the other documents at a similarity of 0.8 or
    more. A text without words, or null, is linked to nothing.
    """

    def sign(frames: Iterable[pd.DataFrame]):
        for block in text_blocks(frames):
            shingles, first = shingle_sets(block["text"].tolist())
            some = np.flatnonzero(np.diff(first))
            values = signatures(shingles, first)
            total = np.add.reduceat(mix(shingles), first[some]) if len(some) else shingles
            shown = np.full(len(block), None, dtype=object)
            sums = pd.array([None] * len(block), dtype="Int64")
            sums[some] = total.view(np.int64)
            for at, row in zip(some, values, strict=True):
                shown[at] = row.tobytes()
            yield pd.DataFrame({"doc_id": block["doc_id"].to_numpy(), "text_hash": block["text_hash"].to_numpy(),
                                "shingles": sums, "signature": shown})

    text_hash = F.xxhash64("text").alias("text_hash")
    signed = stored(
        documents.select("doc_id", "text", text_hash).mapInPandas(
            sign, "doc_id long, text_hash long, shingles long, signature binary"), "signatures")
    # A class is known by its shingles: rows of one doc_id may hold different texts.
    classes = signed.where("shingles is not null and doc_id is not null").groupBy(F.col("shingles").alias("id")).agg(
        F.min(F.struct("doc_id", "text_hash")).alias("shown"), F.count("*").alias("copies"),
        F.first("signature").alias("signature"))
    classes = stored(classes.select("id", "shown.*", "copies", "signature"), "classes")

    def bands(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint32)
            values = values.reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(BAND_ROWS):
                keys = mix(keys + values[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))], names=["id", "bands"])

    buckets = classes.select("id", "signature").mapInArrow(bands, "id long, bands array<long>").select(
        "id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = buckets.join(shared, "band").join(classes.select("id", "signature"), "id")

    def propose(batches: Iterable[pa.RecordBatch]):
        for table in runs(batches, "block"):
            ids = table["id"].to_numpy()
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
            row, label = _forest(*promising_pairs(values), len(ids))
            if len(row):
                yield pa.RecordBatch.from_arrays([pa.array(ids[label]), pa.array(ids[row])], names=["a", "b"])

    candidates = linked_groups(_in_blocks(members, "band").select("block", "id", "signature").mapInArrow(
        propose, "a long, b long"))

    def shingle(frames: Iterable[pd.DataFrame]):
        for block in text_blocks(frames):
            shingles, first = shingle_sets(block["text"].tolist())
            yield pd.DataFrame({"id": block["id"], "group_id": block["group_id"], "copies": block["copies"], "shingles": [
                shingles[low:high].tobytes() for low, high in zip(first[:-1], first[1:], strict=True)]})

    asked = candidates.join(classes.select("id", "doc_id", "text_hash", "copies"), "id")
    sets = documents.select("doc_id", "text", text_hash).join(asked, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]).mapInPandas(shingle, "id long, group_id long, copies long, shingles binary")
    sets = stored(sets, "shingles")

    def verify(batches: Iterable[pa.RecordBatch]):
        for table in runs(batches, "block"):
            ids, part, copies = (table[x].to_numpy() for x in ("id", "part", "copies"))
            sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
            size = np.array([len(x) for x in sets])
            both = intersections(sets)
            linked = both >= SIMILARITY * (size[:, None] + size - both) - 1e-9
            np.fill_diagonal(linked, False)
            row, label = _forest(*np.nonzero(linked), len(ids))
            # Pairs inside one part also meet in other blocks; they count where the part is alone.
            if (part != part[0]).any():
                linked &= part[:, None] != part
            links = linked @ copies
            target = ids.copy()
            target[row] = ids[label]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(target), pa.array(links)], names=["a", "b", "links"])

    verified = stored(_in_blocks(sets, "group_id").select("block", "id", "part", "copies", "shingles").mapInArrow(
        verify, "a long, b long, links long"), "links")
    groups = linked_groups(verified.where("a != b"))
    links = verified.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    copies = classes.select("id", F.col("doc_id").alias("copy_of"), "copies")
    smallest = groups.join(copies, "id").groupBy("group_id").agg(F.min("copy_of").alias("class_id"))
    summary = copies.join(groups.join(smallest, "group_id"), "id", "left").join(links, "id", "left")
    return signed.select("doc_id", F.col("shingles").alias("id")).join(summary, "id", "left").select(
        "doc_id",
        F.coalesce("class_id", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, keeping the smallest id of every linked group.

    Documents without an id stay, as do repeated rows of an id that stays.
    """
    removed = near_duplicates(documents).where("doc_id != class_id").select("doc_id").distinct()
    return documents.join(removed, "doc_id", "left_anti").select(*documents.columns)


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))
