"""Removal of text that an earlier document already holds, byte for byte, found with suffix arrays.

Every string of 50 bytes holds an anchor: the 24 bytes in it with the smallest hash. Neighbouring strings
with one anchor form a fragment, and equal strings always have equal anchors. So only fragments whose anchor
occurs in several documents are brought together, equal ones once; a suffix array over those with the same
anchor tells which of their strings an earlier document holds.

Documents are kept in groups of about 16 MB that the text is shuffled into once; between groups and anchors
travel packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.groups import runs
from aerolake.llm.suffix_array import suffix_groups
from aerolake.llm.text import HashedText
from aerolake.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
GROUP_BYTES = 16 << 20
#: Bytes of fragments that share one suffix array, unless a single anchor has more.
ARRAY_BYTES = 1 << 20

_ANCHOR_BITS = np.uint64((1 << 48) - 1)
_ANCHORS = "part long, bucket long, keys binary, several binary"
_CONTENTS = "part long, bucket long, keys binary, hashes binary, docs binary, sizes binary, texts binary"
_STRIPPED = "n_bytes long, n_removed long, n_spans long, kept binary"


class Fragments:
    """Runs of 50-byte strings with one anchor, within single texts: anchor `key`, text `owner`, and the
    byte range from `start` to `end` that the strings cover."""

    def __init__(self, texts) -> None:
        self.block = HashedText(texts, lower=False)
        at = np.arange(len(self.block.data) - ANCHOR + 1)
        least = self.block.hashes(at, at + ANCHOR) if len(at) else np.zeros(0, dtype=np.uint64)
        wide, width = 1, LENGTH - ANCHOR + 1
        while wide * 2 <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if width > wide:
            least = np.minimum(least[: wide - width], least[width - wide :])
        owner = np.repeat(np.arange(len(texts)), np.maximum(self.block.ends - self.block.starts - LENGTH + 1, 0))
        first = np.searchsorted(owner, np.arange(len(texts)))
        at = self.block.starts[owner] + np.arange(len(owner)) - first[owner]
        key = least[at]
        fresh = np.ones(len(at), dtype=bool)
        fresh[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
        begin = np.flatnonzero(fresh)
        self.key, self.owner, self.start = key[begin], owner[begin], at[begin]
        self.end = at[np.append(begin[1:], len(at))[: len(begin)] - 1] + LENGTH

    @cached_property
    def hash(self) -> np.ndarray:
        """A hash of each run's bytes."""
        return self.block.hashes(self.start, self.end)


def _slices(table: pa.Table, size: int = 1 << 20) -> Iterable[tuple[np.ndarray, Fragments]]:
    """Document ids and fragments of a group's texts, about a megabyte at a time."""
    ids, texts = table["doc_id"].to_numpy(), table["text"].to_pylist()
    block = np.cumsum([len(text or "") + 1 for text in texts]) // size
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        if high > low:
            yield ids[low:high], Fragments(texts[low:high])


def _by_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part that deals with each anchor."""
    return ((keys & _ANCHOR_BITS) % np.uint64(parts)).astype(np.int64)


def first_owners(fragments: list[bytes], documents: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest document of any fragment that holds each 50-byte string, as runs of strings.

    The number of runs of each fragment, then the length and document of every run.
    """
    text = np.frombuffer(b"".join(fragments), dtype=np.uint8)
    sizes = np.fromiter(map(len, fragments), dtype=np.int64, count=len(fragments))
    strings = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(fragments)), strings)
    # No string reaches into the next fragment, so they need nothing between them.
    places = np.arange(len(owner)) + owner * (LENGTH - 1)
    order, groups = suffix_groups(text, LENGTH, places)
    begin = np.flatnonzero(np.diff(groups, prepend=0))
    found = np.empty(len(owner), dtype=np.int64)
    found[order] = np.repeat(np.minimum.reduceat(documents[owner[order]], begin), np.diff(np.append(begin, len(order))))
    edge = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])))
    return np.bincount(owner[edge], minlength=len(fragments)), np.diff(np.append(edge, len(found))), found[edge]


def _packed(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _unpack(table: pa.Table, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=kind)


def _planes(values: np.ndarray, width: int) -> bytes:
    """The low `width` bytes of sorted numbers, all first bytes first: the high ones then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _from_planes(packed: bytes, width: int) -> np.ndarray:
    rows = np.zeros((len(packed) // width, 8), dtype=np.uint8)
    rows[:, :width] = np.frombuffer(packed, dtype=np.uint8).reshape(width, -1).T
    return rows.view(np.uint64)[:, 0]


def _anchors(table: pa.Table, parts: int) -> Iterable[pa.RecordBatch]:
    """The distinct anchors of a document group, by part, with a mark on those of several documents.

    Six bytes of each anchor are enough here: should two agree in them, both are looked at more closely.
    """
    keys, owners = [], []
    for ids, found in _slices(table):
        keys.append(found.key & _ANCHOR_BITS)
        owners.append(ids[found.owner])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    if not len(keys):
        return
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    several = np.minimum.reduceat(owners, begin) != np.maximum.reduceat(owners, begin)
    keys = keys[begin]
    part = _by_part(keys, parts)
    bucket = table["bucket"][0].as_py()
    for p in np.unique(part):
        at = part == p
        yield _packed(part=[int(p)], bucket=[bucket], keys=[_planes(keys[at], 6)], several=[several[at].tobytes()])


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Send back to each document group those of its anchors that several documents have."""
    for table in runs(batches, "part"):
        sent = [_from_planes(x, 6) for x in table["keys"].to_pylist()]
        keys, several = np.concatenate(sent), _unpack(table, "several", bool)
        known, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
        count[inverse[several]] = 2
        shared, at = count[inverse] > 1, 0
        for bucket, own in zip(table["bucket"].to_pylist(), sent, strict=True):
            size = len(own)
            yield _packed(bucket=[bucket], keys=[keys[at : at + size][shared[at : at + size]].tobytes()])
            at += size


def _contents(table: pa.Table, wanted: np.ndarray, parts: int) -> Iterable[pa.RecordBatch]:
    """The distinct fragments of a document group at shared anchors, with their smallest document, by part."""
    wanted = np.sort(wanted)
    if not len(wanted):
        return
    rows, texts = [], []
    for ids, found in _slices(table):
        key = found.key & _ANCHOR_BITS
        at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, key), len(wanted) - 1)] == key)
        rows.append(np.rec.fromarrays([found.key[at], found.hash[at], ids[found.owner[at]]], names="key,hash,doc"))
        data = found.block.data.tobytes()
        texts += [data[a:b] for a, b in zip(found.start[at].tolist(), found.end[at].tolist(), strict=True)]
    rows = np.concatenate(rows)
    order = np.lexsort((rows["doc"], rows["hash"], rows["key"]))
    rows = rows[order]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows["hash"][1:] != rows["hash"][:-1]) | (rows["key"][1:] != rows["key"][:-1])
    rows, order = rows[fresh], order[fresh]
    part, bucket = _by_part(rows["key"], parts), table["bucket"][0].as_py()
    for p in np.unique(part):
        at = np.flatnonzero(part == p)
        own = [texts[i] for i in order[at]]
        yield _packed(part=[int(p)], bucket=[bucket], keys=[rows["key"][at].tobytes()], hashes=[rows["hash"][at].tobytes()],
                      docs=[rows["doc"][at].tobytes()], sizes=[np.array([len(x) for x in own], dtype=np.int32).tobytes()],
                      texts=[zstandard.compress(b"".join(own), 3)])


def _whole_anchors(rows: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> Iterable[np.ndarray]:
    """The rows in lots of about `ARRAY_BYTES`, cut only between anchors."""
    block = (np.cumsum(sizes) - sizes) // ARRAY_BYTES
    begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    cuts = begin[np.flatnonzero(np.diff(block[begin])) + 1]
    return (lot for lot in np.split(rows, cuts) if len(lot))


def _owners(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Tell each document group, for each of its fragments, which document holds which strings first.

    The answer is a list of runs: fragment hash, number of strings, and their first document.
    """
    for table in runs(batches, "part"):
        keys, hashes = _unpack(table, "keys", np.uint64), _unpack(table, "hashes", np.uint64)
        docs, sizes = _unpack(table, "docs", np.int64), _unpack(table, "sizes", np.int32).astype(np.int64)
        data, ends = b"".join(map(zstandard.decompress, table["texts"].to_pylist())), np.cumsum(sizes)
        order = np.lexsort((docs, hashes, keys))
        fresh = np.ones(len(order), dtype=bool)
        fresh[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (keys[order[1:]] != keys[order[:-1]])
        distinct = order[fresh]
        of = np.zeros(len(order), dtype=np.int64)
        of[order] = np.cumsum(fresh) - 1
        # Fragments alone at their anchor need no comparison: one run with their smallest document.
        begin = np.flatnonzero(np.append(True, keys[distinct][1:] != keys[distinct][:-1]))
        count = np.diff(np.append(begin, len(distinct)))
        alone = np.repeat(count, count) == 1
        times = np.ones(len(distinct), dtype=np.int64)
        single = distinct[alone]
        lengths, firsts = [sizes[single] - LENGTH + 1], [docs[single]]
        several = np.flatnonzero(~alone)
        for some in _whole_anchors(several, keys[distinct[several]], sizes[distinct[several]]):
            at = distinct[some]
            fragments = [data[a:b] for a, b in zip((ends[at] - sizes[at]).tolist(), ends[at].tolist(), strict=True)]
            times[some], length, first = first_owners(fragments, docs[at])
            lengths.append(length)
            firsts.append(first)
        lengths, firsts = np.concatenate(lengths), np.concatenate(firsts)
        # Where the runs of each fragment begin in these lists.
        listed = np.concatenate((np.flatnonzero(alone), several))
        start = np.empty(len(distinct), dtype=np.int64)
        start[listed] = np.cumsum(times[listed]) - times[listed]
        at = 0
        for bucket, own in zip(table["bucket"].to_pylist(), table["keys"].to_pylist(), strict=True):
            mine = of[at : at + len(own) // 8]
            at += len(mine)
            n = times[mine]
            run = np.arange(n.sum()) + np.repeat(start[mine] - np.cumsum(n) + n, n)
            yield _packed(bucket=[bucket], hashes=[np.repeat(hashes[distinct[mine]], n).tobytes()],
                          lengths=[lengths[run].tobytes()], firsts=[firsts[run].tobytes()])


def _strip(table: pa.Table, answers: pa.Table) -> Iterable[pa.RecordBatch]:
    """Cut from each document the strings whose first document has a smaller id."""
    hashes, lengths, firsts = (_unpack(answers, x, kind) for x, kind in (
        ("hashes", np.uint64), ("lengths", np.int64), ("firsts", np.int64)))
    order = np.argsort(hashes, kind="stable")
    hashes, lengths, firsts = hashes[order], lengths[order], firsts[order]
    for ids, found in _slices(table):
        low, high = np.searchsorted(hashes, found.hash), np.searchsorted(hashes, found.hash, "right")
        count = high - low
        row = np.repeat(np.arange(len(count)), count)
        run = np.arange(len(row)) + np.repeat(low - np.cumsum(count) + count, count)
        begin = np.cumsum(lengths[run]) - lengths[run]
        begin -= np.repeat(begin[(np.cumsum(count) - count)[count > 0]], count[count > 0])
        start = found.start[row] + begin
        gone = firsts[run] < ids[found.owner[row]]
        change = np.zeros(len(found.block.data) + 1, dtype=np.int32)
        np.add.at(change, start[gone], 1)
        np.add.at(change, (start + lengths[run] + LENGTH - 1)[gone], -1)
        covered = np.cumsum(change[:-1]) > 0
        kept, removed, spans = [], [], []
        for a, b in zip(found.block.starts, found.block.ends, strict=True):
            own = covered[a:b]
            kept.append(found.block.data[a:b][~own].tobytes())
            removed.append(int(own.sum()))
            spans.append(int((np.diff(own.astype(np.int8), prepend=0) == 1).sum()))
        yield pa.RecordBatch.from_arrays(
            [pa.array((found.block.ends - found.block.starts).astype(np.int64)),
             pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["n_bytes", "n_removed", "n_spans", "kept"])


def strip_repeats(documents: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """`row` (a struct of the given columns), `n_bytes`, `n_removed`, `n_spans` and the `kept` bytes per document.

    A byte goes if any 50-byte string that covers it also starts in a document with a smaller id; strings are
    judged on the texts as they came. Null texts count as empty. Rows that share an id count as one document,
    and a row without an id comes after all others.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // GROUP_BYTES + 1
    # One shuffle of the text serves all three passes over the groups.
    groups = documents.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "text", F.struct(*columns).alias("row"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("long").alias("bucket"))

    def by_part(rows: DataFrame) -> DataFrame:
        return rows.repartition(F.col("part")).sortWithinPartitions("part")

    def anchors(table: pa.Table) -> pa.Table:
        return _joined(_anchors(table, parts), _ANCHORS)

    def contents(table: pa.Table, wanted: pa.Table) -> pa.Table:
        return _joined(_contents(table, _unpack(wanted, "keys", np.uint64), parts), _CONTENTS)

    def strip(table: pa.Table, answers: pa.Table) -> pa.Table:
        result = _joined(_strip(table, answers), _STRIPPED)
        return result.add_column(0, "row", table["row"]) if len(table) else table.select(["row"]).slice(0, 0)

    shared = by_part(groups.groupBy("bucket").applyInArrow(anchors, _ANCHORS)).mapInArrow(_shared, "bucket long, keys binary")
    fragments = by_part(groups.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(contents, _CONTENTS))
    answers = fragments.mapInArrow(_owners, "bucket long, hashes binary, lengths binary, firsts binary")
    return groups.groupBy("bucket").cogroup(answers.groupBy("bucket")).applyInArrow(
        strip, f"row {groups.schema['row'].dataType.simpleString()}, {_STRIPPED}")


def without_repeats(documents: DataFrame) -> DataFrame:
    """The documents with all their columns and what is left of their texts.

    A character of which only some bytes are left is dropped. `n_chars`, where present, counts the new text.
    """
    rest = strip_repeats(documents, documents.columns)
    text = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    changed = F.when(F.col("n_removed") > 0, text).otherwise(F.col("row.text"))
    stripped = rest.select("row.*", changed.alias("_left")).withColumn("text", F.col("_left")).drop("_left")
    if "n_chars" in documents.columns:
        stripped = stripped.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return stripped


def _joined(batches: Iterable[pa.RecordBatch], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))])
    batches = list(batches)
    return pa.Table.from_batches(batches).cast(fields) if batches else fields.empty_table()


def repeats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without the strings that earlier ones hold."""
    return strip_repeats(read_table(spark, source_dir, "documents")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
