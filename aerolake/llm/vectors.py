"""Vector columns as numpy matrices, and blocks of vectors that a task can multiply at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block int, ids binary, labels binary, vectors binary"


def complete(column: str) -> Column:
    """True for vectors without null, NaN or infinite components; false for null vectors."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & finite


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """One row per vector, in double precision; shorter vectors are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def vector_blocks(
    rows: DataFrame, size: int, count: int, change: Callable[[np.ndarray], np.ndarray] = lambda rows: rows
) -> DataFrame:
    """`vec_id`, `label` and `embedding` dealt into `count` blocks by a hash of the id.

    Each block is one row: the ids and labels as longs and the changed vectors as doubles, sorted by id. Of rows
    that share an id, the one with the smallest label, then the smallest vector, is kept.
    """
    def pack(table: pa.Table) -> pa.Table:
        ids, labels = (table.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
        vectors = matrix(table.column("embedding"), size)
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
        return pa.table({
            "block": table.column("block")[:1], "ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()],
            "vectors": [np.ascontiguousarray(change(vectors[order])).tobytes()],
        }, schema=pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary())]))

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return (
        rows.select(block.alias("block"), "vec_id", "label", "embedding")
        .groupBy("block").applyInArrow(pack, BLOCK_SCHEMA)
    )


def unpack(batch: pa.RecordBatch, row: int, size: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of one block."""
    ids, labels = (np.frombuffer(batch.column(prefix + c)[row].as_py(), np.int64) for c in ("ids", "labels"))
    return ids, labels, np.frombuffer(batch.column(prefix + "vectors")[row].as_py()).reshape(len(ids), size)


def whole_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of vectors of whole numbers.

    No partial sum exceeds the product of the lengths, so a float type that is exact up to there gives them.
    """
    bound = np.sqrt((left * left).sum(1).max(initial=0) * (right * right).sum(1).max(initial=0))
    if bound < 2**23:
        return left.astype(np.float32) @ right.astype(np.float32).T
    if bound < 2**52:
        return left @ right.T
    return left.astype(np.int64) @ right.astype(np.int64).T
