"""Byte-bounded shards by extendible hashing, with DataFrame operations only.

Rows are placed by the leading bits of a hash. The directory starts with one bucket; a bucket over the byte
limit splits on its next bit, and only that bucket, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import shared_dir
from aerolake.sources.tables import read_table

HASH_BITS = 63
KEY_BITS = 48


def placement_bits(key: str) -> Column:
    """63 hash bits per row: 48 of its key, then 15 of its position in the table.

    The position only matters where the rows of a single key exceed a shard. It is stable for a table that is
    read, not for rows out of a shuffle.
    """
    of_key = F.shiftrightunsigned(F.xxhash64(key), 64 - KEY_BITS)
    of_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - (HASH_BITS - KEY_BITS))
    return F.shiftleft(of_key, HASH_BITS - KEY_BITS).bitwiseOR(of_row)


def shard_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Directory of `cell` (leading hash bits) to `shard` and `depth`, and the number of bits of a cell.

    `sizes` has a row per record with `bits` and `n_bytes`. A shard is named by its bits (`all` for the
    undivided one). A record larger than the limit gets a shard of its own.
    """
    fits = (F.col("n_bytes") <= limit) | (F.col("n_rows") <= 1)
    depth = 12
    while True:
        cells = sizes.groupBy(F.shiftright("bits", HASH_BITS - depth).alias("cell")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
        if depth == HASH_BITS or cells.where(~fits).isEmpty():
            break
        depth = min(depth + 6, HASH_BITS)
    lengths = F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("depth")
    paths = cells.select("*", lengths).withColumn("prefix", F.expr(f"shiftright(cell, {depth} - depth)"))
    nodes = paths.groupBy("depth", "prefix").agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("n_rows").alias("n_rows")
    ).withColumn("fits", fits | (F.col("depth") == depth))
    leaves = paths.join(nodes.select("depth", "prefix", "fits"), ["depth", "prefix"]).where("fits")
    directory = leaves.groupBy("cell").agg(F.min("depth").alias("depth"))
    bits = F.lpad(F.bin(F.expr(f"shiftright(cell, {depth} - depth)")), F.col("depth"), F.lit("0"))
    return directory.select("cell", "depth", F.when(F.col("depth") == 0, "all").otherwise(bits).alias("shard")), depth


def with_shards(documents: DataFrame, limit: int, key: str = "doc_id") -> DataFrame:
    """The documents with `n_bytes` (UTF-8 bytes of the text, 0 if null), `shard` and its `depth`.

    Input columns of those names are replaced. Rows with a null key are placed like any other key.
    """
    shared_dir(documents.sparkSession)
    rows = documents.drop("n_bytes", "shard", "depth", "_bits", "_cell").select(
        "*", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), placement_bits(key).alias("_bits"))
    sizes = rows.select(F.col("_bits").alias("bits"), "n_bytes").checkpoint()
    directory, depth = shard_directory(sizes, limit)
    return (
        rows.withColumn("_cell", F.shiftright("_bits", HASH_BITS - depth))
        .join(directory.withColumnRenamed("cell", "_cell"), "_cell")
        .drop("_cell", "_bits")
    )


def write_shards(documents: DataFrame, path: str, limit: int) -> None:
    """Write the documents as Parquet, one folder per shard."""
    with_shards(documents, limit).write.partitionBy("shard").parquet(path)


def shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in a shard of at most 64 MiB of text."""
    documents = read_table(spark, source_dir, "documents")
    return with_shards(documents, 64 << 20).select("doc_id", "n_bytes", "shard", "depth")
