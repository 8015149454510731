"""Benchmark decontamination: shared word triples lead to passages, which are aligned with the test items.

Every triple of words, in a row or with a gap, is a seed for the test items that hold it, however common it is. Around each seed the
document's words are aligned with the whole item by the Smith-Waterman method, so that edited and paraphrased
copies still score. Passages that hold too few of the item's words to score are left out before.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.text import HashedText, keep_rows, mix, text_blocks
from aerolake.sources.tables import read_table

GRAM = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the best possible alignment score from which a passage counts as a copy.
LEAST_SIMILARITY = 0.5
#: Bytes of test items that are searched for at once.
ITEM_BYTES = 32 << 20
#: Places in test items that the seeds of several texts may lead to at once.
PLACES = 4_000_000

_LEAKS = "doc_id long, item_id long, similarity double, first_word long, last_word long"


def word_grams(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, index of each text's first word, and hash and position of every triple within a text.

    Besides three words in a row, words 1, 2 and 4 of four make a triple where that is another one. Both kinds hash
    alike, so they also meet where a copy has one word more or less. A copy of similar length that scores
    has some triple in common with its item: with a third of its words changed, any three in a row may be gone.
    """
    block = HashedText(texts)
    start, end, first = block.words()
    words = block.hashes(start, end)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    grams, places = [words[:0]], [np.zeros(0, dtype=np.int64)]
    if len(words) >= GRAM:
        pairs = mix(mix(words[:-2]) + words[1:-1])
        places.append(np.flatnonzero(text_of[:-2] == text_of[2:]))
        grams.append((pairs + words[2:])[places[-1]])
    if len(words) > GRAM:
        places.append(np.flatnonzero((text_of[:-3] == text_of[3:]) & (words[2:-1] != words[3:])))
        grams.append((pairs[:-1] + words[3:])[places[-1]])
    return words, first, np.concatenate(grams), np.concatenate(places)


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row pair of word codes, and its last passage position."""
    pairs, width = passages.shape
    steps = -GAP * np.arange(width + 1, dtype=np.int32)
    row = np.zeros((pairs, width + 1), dtype=np.int32)
    best, last = np.zeros(pairs, dtype=np.int32), np.zeros(pairs, dtype=np.int64)
    for column in items.T:
        fresh = np.zeros_like(row)
        fresh[:, 1:] = row[:, :-1] + np.where(passages == column[:, None], MATCH, MISMATCH)
        fresh = np.maximum(np.maximum(fresh, row + GAP), 0)
        row = np.maximum.accumulate(fresh + steps, axis=1) - steps
        at = row.argmax(1)
        peak = row[np.arange(pairs), at]
        last = np.where(peak > best, at - 1, last)
        best = np.maximum(best, peak)
    return best, last


def shared_words(passages: np.ndarray, items: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each row pair, at least the number of the item's words that the passage holds.

    Words are compared by a few bits, so some may count without a match, but none is missed.
    """
    bits = np.uint64((16 << int(passages.shape[1]).bit_length()) - 1)
    row = np.arange(len(passages))[:, None]
    held = np.zeros((len(passages), int(bits) + 1), dtype=bool)
    held[row, passages & bits] = True
    return (held[row, items & bits] & (np.arange(items.shape[1]) < sizes[:, None])).sum(1)


@dataclass
class ItemIndex:
    """Seeds of some test items, sorted by hash, with the items and places where each occurs."""

    item_ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    first_place: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, item_ids: np.ndarray, texts: list[str]) -> ItemIndex:
        words, first, grams, place = word_grams(texts)
        item = np.searchsorted(first, place, "right") - 1
        order = np.argsort(grams, kind="stable")
        seeds, first_place = np.unique(grams[order], return_index=True)
        return cls(item_ids, words, first, seeds, np.append(first_place, len(grams)), item[order],
                   (place - first[item])[order])

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in `grams` that hold a seed, and which."""
        if not len(self.seeds):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.seeds, grams), len(self.seeds) - 1)
        found = np.flatnonzero(self.seeds[at] == grams)
        return found, at[found]

    def _ranges(self, first: np.ndarray, at: np.ndarray, seed: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item, and first and last word of the ranges to align, for seeds found at the places `at`.

        Seeds of one copy give nearly the same range: ranges that start within a slack are aligned once. A repetitive
        text has far more pairs of places than ranges, so the pairs are taken in parts and joined as they come.
        """
        ends = np.cumsum(counts)
        found = [np.zeros(0, dtype=np.int64)] * 5
        for begin in range(0, int(counts.sum()), PLACES):
            pair = np.arange(begin, min(begin + PLACES, ends[-1]))
            hit = np.searchsorted(ends, pair, "right")
            posting = self.first_place[seed[hit]] + pair - ends[hit] + counts[hit]
            item, text = self.items[posting], np.searchsorted(first, at[hit], "right") - 1
            length = np.diff(self.first)[item]
            slack = length // 4 + 2
            start = at[hit] - self.offsets[posting]
            low, high = np.maximum(start - slack, first[text]), np.minimum(start + length + slack, first[text + 1])
            found = self._joined(*(np.append(x, y) for x, y in zip(found, (text, item, low, low, high), strict=True)))
        return found[0], found[1], found[2], found[4]

    def _joined(self, text: np.ndarray, item: np.ndarray, low: np.ndarray, latest: np.ndarray, high: np.ndarray) -> list[np.ndarray]:
        """Ranges of one text and item joined where they start within a slack; `latest` is the last start of a range."""
        order = np.lexsort((low, item, text))
        text, item, low, latest, high = (x[order] for x in (text, item, low, latest, high))
        same = (text[1:] == text[:-1]) & (item[1:] == item[:-1])
        # A range may start within an earlier, longer one: compare with the latest start so far of its text and item.
        block = np.append(0, np.cumsum(~same))
        width = int(latest.max()) + 1
        reach = np.maximum.accumulate(latest + block * width) - block * width
        slack = np.diff(self.first)[item] // 4 + 2
        group = np.flatnonzero(np.append(True, ~same | (low[1:] - reach[:-1] > slack[1:])))
        return [text[group], item[group], low[group], np.maximum.reduceat(latest, group), np.maximum.reduceat(high, group)]

    def copies(self, texts) -> pd.DataFrame:
        """`text`, `item`, `similarity` and first and last word of the best copy of each item in each text."""
        words, first, grams, place = word_grams(texts)
        at, seed = self.hits(grams)
        counts = np.diff(self.first_place)[seed]
        if counts.sum() > PLACES and len(texts) > 1:
            half = len(texts) // 2
            later = self.copies(texts[half:])
            return pd.concat([self.copies(texts[:half]), later.assign(text=later["text"] + half)], ignore_index=True)
        text, item, low, high = self._ranges(first, place[at], seed, counts)
        group = np.arange(len(text))
        if not len(group):
            return pd.DataFrame({x: [] for x in ("text", "item", "similarity", "first_word", "last_word")})
        score, start, last = (np.zeros(len(group), dtype=np.int64) for _ in range(3))
        size = np.diff(self.first)[item]
        order = np.argsort(high - low)
        wide = np.cumsum((high - low)[order]) // 50_000
        for part in np.split(order, np.flatnonzero(np.diff(wide)) + 1):
            if len(part):
                passages = _padded(words, low[part], high[part], 1)
                wanted = _padded(self.words, self.first[item[part]], self.first[item[part] + 1], 2)
                able = shared_words(passages, wanted, size[part]) >= LEAST_SIMILARITY * size[part]
                part, passages, wanted = part[able], passages[able], wanted[able]
                score[part], last[part] = align(passages, wanted)
                good = np.flatnonzero(score[part] >= LEAST_SIMILARITY * MATCH * size[part])
                if len(good):
                    # Of several copies the first counts: look back from its end.
                    upto = np.where(np.arange(passages.shape[1]) <= last[part[good], None], passages[good], np.uint64(1))
                    _, back = align(upto[:, ::-1], wanted[good, ::-1])
                    start[part[good]] = passages.shape[1] - 1 - back
        found = pd.DataFrame({"text": text, "item": item, "similarity": score / (MATCH * size),
                              "first_word": low - first[text] + start, "last_word": low - first[text] + last})
        found = found[found["similarity"] >= LEAST_SIMILARITY].sort_values("similarity", ascending=False, kind="stable")
        return found.drop_duplicates(["text", "item"])


def _padded(words: np.ndarray, low: np.ndarray, high: np.ndarray, filler: int) -> np.ndarray:
    """Slices of `words` as rows of equal length; different fillers never match each other."""
    at = low[:, None] + np.arange((high - low).max())
    return np.where(at < high[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(filler))


def item_indexes(benchmark: DataFrame) -> Iterable[ItemIndex]:
    """Indexes that together hold all test items, each of about 32 MB of text at most.

    Items under three words and null texts are not searched for.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().to_pandas().sort_values(["item_id", "text"])
        yield ItemIndex.of(rows["item_id"].to_numpy(), rows["text"].tolist())


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item it holds a copy of: similarity (0.5 to 1) and word range.

    Words are counted from 0 in the lower-cased text. Repeated test items are reported once per `item_id`.
    """
    found = None
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def search(frames, shared=shared):
            for block in text_blocks(frames):
                rows = shared.value.copies(block["text"].tolist())
                at = rows["text"].to_numpy(dtype=np.int64)
                yield pd.DataFrame({
                    "doc_id": block["doc_id"].to_numpy()[at],
                    "item_id": shared.value.item_ids[rows["item"].to_numpy(dtype=np.int64)],
                    "similarity": rows["similarity"].astype(float), "first_word": rows["first_word"], "last_word": rows["last_word"]})

        leaks = documents.select("doc_id", "text").mapInPandas(search, _LEAKS)
        found = leaks if found is None else found.unionAll(leaks)
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a test item, with all their columns."""
    kept = documents
    for index in item_indexes(benchmark):
        shared = documents.sparkSession.sparkContext.broadcast(index)

        def clean(texts, shared=shared):
            found = np.ones(len(texts), dtype=bool)
            found[shared.value.copies(texts)["text"].to_numpy(dtype=np.int64)] = False
            return found

        kept = keep_rows(kept, clean)
    return kept


def leaks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
