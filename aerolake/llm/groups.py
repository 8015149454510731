"""Spark helpers shared by the operators on pairs: stored steps, runs of equal keys, linked groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import scratch_path


def stored(rows: DataFrame, name: str, compression: str = "snappy", file_rows: int = 0) -> DataFrame:
    """The rows, written to the shared folder and read back: later steps neither recompute nor lose them.

    Rows of megabytes need a limit of `file_rows` to a file: Parquet is written and read a hundred rows and more at
    a time, all of which a task would hold in memory.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.option("maxRecordsPerFile", file_rows).parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of neighbouring rows with one key, from batches sorted by it; a run may span batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(batch)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if waiting and waiting[-1].column(key)[0].as_py() != values[low]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(low, high - low))
    if waiting:
        yield pa.Table.from_batches(waiting)


def linked_groups(edges: DataFrame) -> DataFrame:
    """`id` and `group_id` (the smallest id it is linked to, directly or not) of every id in `a`-`b` edges.

    Labels pass along edges and then to the label's own label, so the rounds grow with the logarithm of the
    longest chain. Every round is stored.
    """
    both = stored(edges.select("a", "b").unionAll(edges.select("b", "a")).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group_id")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "group_id"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("group_id").alias("near"))
        )
        moved = labels.join(near, "id").select("id", F.col("group_id").alias("old"), F.least("group_id", "near").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("group_id").alias("further"))
        moved = stored(moved.join(jump, "next").select("id", "old", F.least("next", "further").alias("group_id")), "labels")
        labels = moved.select("id", "group_id")
        if moved.where("old != group_id").isEmpty():
            return labels
