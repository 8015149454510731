"""Exact top-k search by inner product over a pivot-distance index.

Vectors gain one coordinate that gives all the same length, so the largest inner product is the smallest
distance. Each vector is filed under its nearest pivot and sorted by its distance to it, in blocks that are
thin annuli around a pivot. A query first searches the annulus it would lie in itself, which bounds the distance
of its k-th best match; by the triangle inequality it then needs only annuli that reach within this bound.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.session import scratch_path
from aerolake.sources.tables import read_table

SCALE = 1024
PIVOTS = 64
#: Vectors the pivots are chosen from.
SAMPLE = 4096
BLOCK_ROWS = 2048
QUERY_ROWS = 512

_BLOCKS = "block string, pivot int, low double, high double, ids binary, vectors binary"


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id` and `vector`: every component times 1024, rounded down. Incomplete vectors are left out.

    That is, null vectors and those that hold a null, NaN or infinite component, and rows with a null id. Shorter vectors count as
    padded with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    rows = np.zeros((len(column), size))
    for i, values in enumerate(column.to_pylist()):
        rows[i, : len(values)] = values
    return rows


def _lengthened(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with a coordinate that brings each to the same length."""
    rest = np.sqrt(np.maximum(longest - (rows * rows).sum(1), 0))
    return np.column_stack([rows, rest])


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows * rows).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray, longest: float) -> DataFrame:
    """One row per block: up to 2,048 vectors of one pivot, next to each other by distance."""
    size = pivots.shape[1] - 1

    def assign(batches):
        for batch in batches:
            away = _distances(_lengthened(_matrix(batch.column("vector"), size), longest), pivots)
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest]), *batch.columns],
                names=["pivot", "distance", "vec_id", "vector"])

    def cut(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            pivot = batch.column("pivot").to_numpy()
            edges = np.unique(np.concatenate(
                (np.arange(0, len(pivot), BLOCK_ROWS), np.flatnonzero(np.diff(pivot)) + 1, [len(pivot)])))
            rows = []
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(low, high - low)
                ids, away = part.column("vec_id").to_numpy(), part.column("distance").to_numpy()
                rows.append((f"{pivot[low]}-{away[0]!r}-{ids[0]}-{ids[-1]}-{len(ids)}", int(pivot[low]), away[0], away[-1],
                             ids.tobytes(), _matrix(part.column("vector"), size).tobytes()))
            if rows:
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["block", "pivot", "low", "high", "ids", "vectors"]).astype(
                        {"pivot": "int32"}), preserve_index=False)

    filed = vectors.mapInArrow(assign, "pivot int, distance double, vec_id long, vector array<long>")
    # Ranges end between single vectors, so many equal vectors still spread over tasks.
    return filed.repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions(
        "pivot", "distance", "vec_id").mapInArrow(cut, _BLOCKS)


def _search(pairs: DataFrame, blocks: DataFrame, size: int, k: int) -> DataFrame:
    """Best k matches in each block for the queries sent to it (`block`, `query_id`, `query`)."""
    chunk = F.floor(F.row_number().over(Window.partitionBy("block", "spread").orderBy("query_id")) / QUERY_ROWS)
    batches = (
        pairs.withColumn("spread", F.pmod(F.xxhash64("query_id"), F.lit(16))).withColumn("chunk", chunk)
        .groupBy("block", "spread", "chunk").agg(F.collect_list(F.struct("query_id", "query")).alias("queries"))
        .join(blocks.select("block", "ids", "vectors"), "block")
    )

    def search(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for queries, ids, vectors in zip(*(batch.column(x) for x in ("queries", "ids", "vectors")), strict=True):
                queries = queries.values
                asked = queries.field("query_id").to_numpy()
                ids = np.frombuffer(ids.as_py(), dtype=np.int64)
                vectors = np.frombuffer(vectors.as_py()).reshape(len(ids), size)
                wanted = _matrix(queries.field("query"), size)
                # Doubles are exact for whole numbers up to 2**53; larger products need integers.
                if np.abs(wanted).max(initial=0) * np.abs(vectors).max(initial=0) * max(size, 1) < 2**53:
                    scores = (wanted @ vectors.T).astype(np.int64)
                else:
                    scores = wanted.astype(np.int64) @ vectors.T.astype(np.int64)
                for query_id, row in zip(asked, scores, strict=True):
                    own = ids != query_id
                    found, known = row[own], ids[own]
                    if len(found) > k:
                        least = np.partition(found, len(found) - k)[len(found) - k]
                        found, known = found[found >= least], known[found >= least]
                    best = np.lexsort((known, -found))[:k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(best), query_id)), pa.array(known[best]), pa.array(found[best])],
                        names=["query_id", "vec_id", "score"])

    return batches.select("queries", "ids", "vectors").mapInArrow(search, "query_id long, vec_id long, score long")


def _top(matches: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of each query's k highest inner products, ties to the smaller id.

    Both inputs have `vec_id` and whole-number `vector`; rows with the query's own id are not matched. With
    fewer than k others, all are returned. A repeated query counts once; a repeated candidate is a match per row.
    """
    spark = vectors.sparkSession
    shape = vectors.agg(F.max(F.size("vector")).alias("size"), F.max(
        F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)).alias("longest")).first()
    size, longest = shape["size"] or 0, shape["longest"] or 0.0
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    sample = _lengthened(_matrix(sample["vector"], size), longest)
    # Farthest-first choice spreads the pivots; copies of one vector give a single pivot.
    chosen, away = [], np.full(len(sample), np.inf)
    while len(chosen) < PIVOTS and away.max(initial=0) > 1e-6:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distances(sample, sample[chosen[-1:]])[:, 0])
    pivots = sample[chosen] if chosen else np.zeros((1, size + 1))

    path = scratch_path(spark, "annuli")
    build_index(vectors, pivots, longest).write.parquet(path)
    blocks = spark.read.parquet(path)

    def reach(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            away = _distances(_lengthened(_matrix(batch.column("vector"), size), longest), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(away))], names=["query_id", "query", "away"])

    # Repeated rows of a query would each find the same matches.
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector")).mapInArrow(reach, "query_id long, query array<long>, away array<double>")
    annuli = blocks.select("block", "pivot", "low", "high")
    per_pivot = asked.select("query_id", "query", F.posexplode("away").alias("pivot", "distance"))
    gap = F.greatest(F.col("low") - F.col("distance"), F.col("distance") - F.col("high"), F.lit(0.0))
    near = F.array_position("away", F.array_min("away")) - 1
    home = asked.select("query_id", "query", near.cast("int").alias("pivot"), F.array_min("away").alias("distance"))
    first = home.join(annuli, "pivot").groupBy("query_id").agg(
        F.min_by("block", F.struct(gap, "block")).alias("block"), F.first("query").alias("query"))
    path = scratch_path(spark, "first-matches")
    first.select("query_id", "block").join(asked, "query_id").select("query_id", "query", "block").write.parquet(path)
    first = spark.read.parquet(path)
    matches = _top(_search(first, blocks, size, k), k).drop("rank")
    path = scratch_path(spark, "bounds")
    matches.write.parquet(path)
    matches = spark.read.parquet(path)
    # Equal lengths: squared distance is twice the squared length less twice the product.
    bound = matches.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
    radius = F.sqrt(F.greatest(F.lit(2 * longest) - 2 * F.col("least"), F.lit(0.0))) * (1 + 1e-9) + 1e-3
    rest = (
        per_pivot.join(bound, "query_id", "left").join(annuli, "pivot")
        .where(F.col("least").isNull() | (gap <= radius))
        .join(first.select("query_id", "block"), ["query_id", "block"], "left_anti")
        .select("block", "query_id", "query")
    )
    return _top(matches.unionByName(_search(rest, blocks, size, k)), k).select("query_id", "rank", "vec_id", "score")


def nearest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = whole_vectors(read_table(spark, source_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
