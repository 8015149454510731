"""The load of check-in counters, kept up to date as check-ins arrive.

Every micro-batch is added up per counter and quarter hour and written to a folder
named by its batch id, replacing what an interrupted attempt left there. The load
is the sum over all batches. So rows count once, however late they come and however
often the stream restarts, and no state has to be kept open for late ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.session import scratch_path
from aerolake.sources.tables import table_path

QUARTER = 15 * 60
TOTALS = ("checkins", "con_equipaje")


def quarter_hours(checkin: DataFrame) -> DataFrame:
    """Check-ins and those with bags per ``counter`` and ``inicio``, the start of a quarter hour in UTC."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds("fecha_hora") / QUARTER) * QUARTER)
    return checkin.groupBy("counter", start.alias("inicio")).agg(
        F.count(F.lit(1)).alias("checkins"), F.count_if("con_equipaje").alias("con_equipaje"))


def start_counter_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         processing_time: str | None = None) -> StreamingQuery:
    """Follow the Parquet files of ``source``; progress lives in ``checkpoint``.

    Without ``processing_time`` the stream takes all files present and stops.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        quarter_hours(batch).write.mode("overwrite").parquet(f"{out.rstrip('/')}/lote={batch_id}")

    reader = spark.readStream.schema(schemas.CHECKIN.struct())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def counter_load(spark: SparkSession, out: str) -> DataFrame:
    """The load so far: ``counter, inicio, checkins, con_equipaje``. Before the first batch it is empty."""
    schema = "counter string, inicio timestamp, checkins bigint, con_equipaje bigint, lote bigint"
    batches = spark.read.schema(schema).parquet(out)
    return batches.groupBy("counter", "inicio").agg(*(F.sum(c).alias(c) for c in TOTALS))


def checkin_counter_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the check-in table to its end and return the load of all counters."""
    out = scratch_path(spark, "counter-load")
    # A stream reads a folder or a pattern; as a pattern, the table may also be a single file.
    source = table_path(source_dir, "checki[n]")
    start_counter_stream(spark, source, out, scratch_path(spark, "counter-progress")).awaitTermination()
    return counter_load(spark, out)


COUNTER_LOAD_SQL = """
SELECT counter, time_bucket(INTERVAL 15 MINUTE, fecha_hora AT TIME ZONE 'UTC') AS inicio,
       count(*)::BIGINT AS checkins, count(*) FILTER (WHERE con_equipaje)::BIGINT AS con_equipaje
FROM checkin GROUP BY 1, 2
"""
