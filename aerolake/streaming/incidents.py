"""Continuous flattening of incident documents arriving as JSON Lines files.

The file source records, in the checkpoint, which files make up each
micro-batch before the batch runs. Each batch is written by ``foreachBatch``
into folders named by its batch id, with overwrite: a batch replayed after a
failure rewrites exactly the same folders from exactly the same files, so
every document lands once however often the job stops and restarts. The batch
is cached while it feeds its three outputs, so the files are parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolake import schemas
from aerolake.functions.time import parse_timestamp
from aerolake.operators import reshape

OUTPUTS = ("incidencia", "incidencia_afecta_recurso", "incidencia_retrasa_vuelo")
BATCH_COLUMN = "lote"


def flatten_incident_batch(docs: DataFrame) -> dict[str, DataFrame]:
    """One batch of incident documents as the incident table (timestamps parsed,
    empty text null) and its two link tables."""
    incidencia = reshape.project_incidents(docs).withColumns({
        "fecha_reporte": parse_timestamp("fecha_reporte"),
        "fecha_cierre": parse_timestamp("fecha_cierre"),
    })
    return {
        "incidencia": incidencia,
        "incidencia_afecta_recurso": reshape.explode_incident_resources(docs),
        "incidencia_retrasa_vuelo": reshape.explode_incident_flights(docs),
    }


def _batch_writer(out_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, df in flatten_incident_batch(batch).items():
                (df.write.mode("overwrite")
                 .parquet(f"{out_root.rstrip('/')}/{name}/{BATCH_COLUMN}={batch_id}"))
        finally:
            batch.unpersist()
    return write


def start_incident_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start the stream from ``source`` (a folder of JSON Lines files).

    ``available_now`` processes every file present and stops; otherwise the
    query runs continuously with ``processing_time`` triggers. Progress lives in
    ``checkpoint``; restarting with the same checkpoint resumes after the last
    committed batch.
    """
    reader = spark.readStream.schema(schemas.INCIDENCIAS_DOC).option("mode", "PERMISSIVE")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.json(source).writeStream.foreachBatch(_batch_writer(out_root))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_stream_output(spark: SparkSession, out_root: str, name: str = "incidencia"
                       ) -> DataFrame:
    """One output table of the stream, all batches, without the batch column."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{name}").drop(BATCH_COLUMN)


def run_incident_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present now, wait for the stream to finish, and return
    the incident table."""
    query = start_incident_stream(spark, source, out_root, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_stream_output(spark, out_root)


def stream_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows of each stream output: ``tabla, filas``."""
    frames = [read_stream_output(spark, out_root, n).agg(F.count(F.lit(1)).alias("filas"))
              .select(F.lit(n).alias("tabla"), "filas") for n in OUTPUTS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
