"""Collocations: phrases whose words stand together more often than their parts would by chance.

A phrase can only be frequent if all its parts are. So candidates grow word by word: pairs of frequent words that
occur often enough, then phrases whose first and last parts are both frequent. They are held in double-array tries
of a bounded size that every task receives. A task moves all places of its texts through the trie at once, one
word further per step, and counts the states they end in; the counts of all tasks are summed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.llm.double_array import build
from aerolake.llm.groups import stored
from aerolake.llm.text import HashedText, mix, text_blocks
from aerolake.sources.tables import read_table

LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000
#: Candidates in one trie; more candidates take more tries, and one more look at the texts each.
TRIE_PHRASES = 250_000
#: Phrases whose counts travel together to be summed.
PART_PHRASES = 512
#: Bits of the filter of frequent words.
FILTER_BITS = 26
BLOCK_CHARS = 1 << 21
#: Blocks in one file, and so in the memory of a task that writes or reads them.
FILE_BLOCKS = 8

_CODES = np.arange(256)
_LINE_ENDS = (_CODES >= 10) & (_CODES <= 13)
#: Bytes that end a piece of text; 255 lies between texts.
PIECE_ENDS = np.isin(_CODES, list(b".,;:!?")) | _LINE_ENDS | (_CODES == 255)
_WORD_BYTES = ~(PIECE_ENDS | (_CODES == 32) | (_CODES == 9))


_BLOCKS = "langs array<string>, words array<string>, ids array<long>, n array<long>, codes binary"


def _encode(rows: pd.DataFrame) -> dict[str, object]:
    """The distinct words of some texts, and the texts as a row of 32-bit numbers of these words.

    Words are numbered from 1 in `codes`; a 0 ends each piece. A word's id is a hash of it and its language.
    """
    text = HashedText(rows["text"].tolist(), lower=False, ascii_lower=True)
    start, end, first = text.words(_WORD_BYTES)
    langs, lang = np.unique(rows["lang"].to_numpy(dtype=object).astype(str), return_inverse=True)
    names = HashedText(list(langs), lower=False)
    lang = np.repeat(lang, np.diff(first))
    hashes = mix(text.hashes(start, end) ^ mix(names.hashes(names.starts, names.ends))[lang])
    ids, at, codes, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    piece = np.cumsum(PIECE_ENDS[text.data], dtype=np.int32)[start]
    data = text.data.tobytes()
    return {
        "langs": langs[lang[at]], "ids": ids.view(np.int64), "n": n,
        "words": [data[a:b].decode("utf-8", "replace") for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)],
        "codes": np.insert(codes.astype(np.int32) + 1, np.flatnonzero(np.diff(piece)) + 1, 0).tobytes(),
    }


def encoded(texts: DataFrame) -> DataFrame:
    """`lang` and `text` in blocks of numbered words, so that the texts are split only once."""

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in text_blocks(frames, size=BLOCK_CHARS):
            yield pd.DataFrame([_encode(rows)])

    return texts.mapInPandas(encode, _BLOCKS)


def frequent_words(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`lang` and `total` of all words, and `lang`, `word`, `id` and `n` of the frequent ones."""
    each = blocks.select(F.explode(F.arrays_zip("langs", "words", "ids", "n")).alias("w")).select(
        F.col("w.langs").alias("lang"), F.col("w.words").alias("word"), F.col("w.ids").alias("id"), F.col("w.n").alias("n"))
    # Counted by id alone; only the frequent words are spelled out.
    often = stored(each.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "frequent-ids")
    spelled = each.select("id", "lang", "word").join(often, "id").groupBy("id", "n").agg(
        F.min("lang").alias("lang"), F.min("word").alias("word"))
    return each.groupBy("lang").agg(F.sum("n").alias("total")), stored(spelled, "frequent-words")


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in a `key_filter`."""
    prefix = keys >> np.uint64(64 - FILTER_BITS)
    return (bits[prefix >> np.uint64(5)] >> (prefix & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word ids and numbered words of each block; a 0 stands for the end of a piece, also at the very end."""
    for batch in batches:
        for ids, codes in zip(batch.column("ids"), batch.column("codes"), strict=True):
            codes = np.frombuffer(codes.as_py(), np.int32)
            yield ids.values.to_numpy(), np.append(codes, np.zeros(LONGEST, np.int32))


def key_filter(keys: DataFrame) -> np.ndarray:
    """One bit per prefix of a key: a filter of fixed size, however many phrases are frequent."""
    place = keys.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("place"))
    cells = place.groupBy(F.shiftright("place", 5).alias("cell")).agg(
        F.expr("bit_or(shiftleft(1L, int(place % 32)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bits


def extended(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases that gain one word; the order of the words matters."""
    return mix(keys + np.uint64(1)) + words


def repeated_phrases(blocks: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Phrases that occur often enough, made of two frequent ones a word apart.

    `key` and `words` (ids), `front` (the key without the last word) and `n`. `shorter` has `key` and `words`.
    """
    shared = blocks.sparkSession.sparkContext.broadcast(key_filter(shorter))

    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for ids, codes in _read(batches):
            words = np.append(np.uint64(0), mix(ids.view(np.uint64)))[codes]
            keys, whole = np.append(0, ids).view(np.uint64)[codes], codes > 0
            for step in range(1, size - 1):
                keys = extended(keys[:-1], words[step:])
                whole = whole[:-1] & (codes[step:] > 0)
            known = whole & in_filter(bits, keys)
            at = np.flatnonzero(known[:-1] & known[1:])
            last = codes[at + size - 1]
            _, first, n = np.unique(extended(keys[at], words[at + size - 1]), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at[first]].view(np.int64)), pa.array(ids[last[first] - 1]), pa.array(n)],
                names=["front", "next", "n"])

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            front, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("key", "next"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(extended(front, mix(last)).view(np.int64)), *(batch.column(c) for c in ("words", "key", "n"))],
                names=["key", "words", "front", "n"])

    often = (
        blocks.select("ids", "codes").mapInArrow(gather, "front long, next long, n long")
        .groupBy(F.col("front").alias("key"), "next").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)
    )
    return often.join(shorter.select("key", "words"), "key").select(
        "key", "next", F.array_append("words", F.col("next")).alias("words"), "n").mapInArrow(
        keyed, "key long, words array<long>, front long, n long")


def _count_in_trie(blocks: DataFrame, lists: pa.ListArray) -> DataFrame:
    """`words` and `n` of the listed phrases, which go into one trie."""
    lengths = lists.value_lengths().to_numpy()
    known, codes = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    phrases = np.zeros((len(lengths), lengths.max()), np.int64)
    phrases[np.arange(phrases.shape[1]) < lengths[:, None]] = codes + 1
    trie, states = build(phrases, len(known))
    shared = blocks.sparkSession.sparkContext.broadcast((known, trie, states, phrases, lengths))

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, trie, states, phrases, _ = shared.value
        totals = np.zeros(len(trie.owner), np.int64)
        for ids, codes in _read(batches):
            near = np.minimum(np.searchsorted(known, ids), len(known) - 1)
            symbols = np.append(0, np.where(known[near] == ids, near + 1, 0))[codes]
            places = np.flatnonzero(symbols)
            state = np.zeros(len(places), np.int64)
            for step in range(phrases.shape[1]):
                state = trie.step(state, symbols[places + step])
                places, state = places[state >= 0], state[state >= 0]
                totals += np.bincount(state, minlength=len(totals))
        parts = np.array_split(totals[states], len(states) // PART_PHRASES + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(parts), dtype=np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())],
            names=["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        known, _, _, phrases, lengths = shared.value
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        at = np.array_split(np.arange(len(phrases)), len(phrases) // PART_PHRASES + 1)[table["part"][0].as_py()]
        cuts = np.append(0, np.cumsum(lengths[at])).astype(np.int32)
        kept = phrases[at]
        return pa.table({"words": pa.ListArray.from_arrays(cuts, known[kept[kept > 0] - 1]), "n": counts})

    counted = blocks.select("ids", "codes").mapInArrow(walk, "part int, counts binary")
    return counted.groupBy("part").applyInArrow(add, "words array<long>, n long")


def _count(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    """`words` and `n` of the candidates that are frequent."""
    tries = candidates.count() // TRIE_PHRASES + 1
    dealt = candidates.withColumn("trie", F.pmod(F.xxhash64(F.col("words")[0]), F.lit(tries)))
    rows = candidates.select("words", F.lit(0).cast("long").alias("n"))
    for number in range(tries):
        lists = dealt.where(F.col("trie") == number).select("words").toArrow()["words"].combine_chunks()
        if len(lists):
            rows = rows.unionAll(_count_in_trie(blocks, lists))
    return rows.where(F.col("n") >= LEAST_COUNT)


def frequent_phrases(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word totals (`lang`, `total`), and `lang`, `phrase`, `words` (a list) and `n` of all frequent words and phrases."""
    blocks = stored(encoded(texts), "words-of-texts", "zstd", FILE_BLOCKS)
    totals, single = frequent_words(blocks)
    level = single.select(F.col("id").alias("key"), F.array("id").alias("words"))
    candidates = None
    for size in range(2, LONGEST + 1):
        level = stored(repeated_phrases(blocks, level, size), "candidates")
        candidates = level if candidates is None else candidates.unionAll(level)
    counted = stored(_count(blocks, candidates.select("words")), "phrases").withColumn("phrase", F.monotonically_increasing_id())
    spelled = (
        stored(counted, "numbered").select("phrase", "n", F.posexplode("words").alias("place", "id"))
        .join(single.select("lang", "word", "id"), "id")
        .groupBy("phrase", "lang", "n").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
        .select("lang", F.col("words.word").alias("words"), "n")
    )
    every = spelled.unionAll(single.select("lang", F.array("word").alias("words"), "n"))
    return totals, every.withColumn("phrase", F.array_join("words", " "))


def collocations(documents: DataFrame) -> DataFrame:
    """The phrases of two to five words with the highest scores, ranked within each language.

    Texts are split at punctuation and line ends into pieces, and these at blanks and tabs into words; A-Z count as
    lower case. `n` is the number of words of the language, `a` how often the phrase occurs. Cut in two, the parts
    occur `l` and `r` times; its score is the lowest floor(1000 * a * n / (l * r)) of all cuts, the earlier cut at
    equal scores. Phrases under 100 occurrences are left out, and so are those that never occur outside one longer
    phrase. A null language counts as `und`, a null text as empty; repeated rows count as often as they occur; a
    table without frequent phrases gives no rows.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    totals, counted = frequent_phrases(texts)
    counted = stored(counted, "spelled")
    size = F.size("words")
    phrases = counted.where(size > 1)
    parts = counted.select("lang", "phrase", F.col("n").alias("count"))

    # A phrase bound to a longer one is also bound to one that is a single word longer.
    longer = phrases.where(size > 2)
    inner = [F.array_join(F.slice("words", start, size - 1), " ") for start in (1, 2)]
    bound = longer.select("lang", F.explode(F.array(*inner)).alias("phrase"), "n").distinct()
    free = phrases.join(bound, ["lang", "phrase", "n"], "left_anti")

    cuts = free.join(totals, "lang").select(
        "lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), "words",
        F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    halves = cuts.select(
        "*", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    both = (
        halves.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    )
    score = F.expr("(1000 * cast(a as decimal(16, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = both.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= REPORTED)
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    )


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(read_table(spark, source_dir, "documents"))
