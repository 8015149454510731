"""Ingestion into the dated CSV lake, local flattening and typed loading.

Each source table is read whole and written straight from the executors to
its dated folder; rows never pass through the driver. Row counts are observed
during the write itself. Only the per-table manifest (one row per table) is
built on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.operators import reshape
from aerolake.session import scratch_path
from aerolake.sources import snapshots
from aerolake.sources.csv import LoadError, cast_to_table, read_csv_text, write_csv
from aerolake.sources.documents import read_documents, write_jsonl
from aerolake.sources.jdbc import read_jdbc_table
from aerolake.sources.tables import read_table

MANIFEST_SCHEMA = "tabla string, filas bigint, ruta string"

PASSENGER_TABLES = ("persona", "pasajero", "ticket", "checkin", "equipaje",
                    "categoria_migratoria")
FLIGHT_TABLES = ("aerolinea", "aeronave", "vuelo", "asiento", "empleado", "tripulacion",
                 "operativo_tierra", "opera_tripulacion")
INFRASTRUCTURE_TABLES = ("recurso", "incidencia", "incidencia_afecta_recurso",
                         "incidencia_retrasa_vuelo", "asignacion")


#: Tables that a flight system may lack.
OPTIONAL_TABLES = ("asiento", "empleado", "tripulacion", "operativo_tierra", "opera_tripulacion")


def run_date(date: str | dt.date | None = None) -> str:
    """The run date as YYYY-MM-DD; today in UTC by default."""
    if date is None:
        return dt.datetime.now(dt.timezone.utc).date().isoformat()
    return date.isoformat() if isinstance(date, dt.date) else str(date)


def ingest_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, system: str,
                  date: str | None = None, on_empty: str = "header",
                  dry_run_root: str | None = None) -> DataFrame:
    """Snapshot each table under ``<root>/raw/<system>/<table>/<date>/``.

    ``dry_run_root`` sends the same files to another (local) root. Returns the
    manifest: one row per table with rows written and file path.
    """
    target = dry_run_root or root
    day = run_date(date)
    manifest = []
    for name, df in tables.items():
        rows, path = snapshots.write_snapshot(df, target, system, name, day, on_empty)
        manifest.append((name, rows, path))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def source_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    """The named source tables of ``source_dir``; only ``OPTIONAL_TABLES`` may be absent."""
    return {name: read_table(spark, source_dir, name) for name in names
            if name not in OPTIONAL_TABLES
            or snapshots.path_exists(spark, f"{source_dir.rstrip('/')}/{name}.parquet")}


def jdbc_sources(spark: SparkSession, url: str, names, properties: dict[str, str] | None = None,
                 partition_columns: Mapping[str, str] | None = None,
                 num_partitions: int = 8, table_names: Mapping[str, str] | None = None
                 ) -> dict[str, DataFrame]:
    """Source tables read whole over JDBC, keyed by lake table name.

    ``partition_columns`` names a numeric key per table for parallel range reads;
    ``table_names`` maps lake names to the database's names where they differ.
    Columns keep the database's names; the lake snapshot keeps them as found.
    """
    partition_columns = partition_columns or {}
    table_names = table_names or {}
    return {n: read_jdbc_table(spark, url, table_names.get(n, n), partition_columns.get(n),
                               num_partitions, properties=properties) for n in names}


def ingest_passenger_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                              date: str | None = None, dry_run_root: str | None = None
                              ) -> DataFrame:
    """Passenger system: empty tables are skipped (no file)."""
    return ingest_tables(spark, tables, root, "ms1", date, "skip", dry_run_root)


def ingest_flight_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], root: str,
                           date: str | None = None, dry_run_root: str | None = None
                           ) -> DataFrame:
    """Flight system: empty tables get a header-only file."""
    return ingest_tables(spark, tables, root, "ms2", date, "header", dry_run_root)


def ingest_infrastructure_snapshot(spark: SparkSession, recursos: DataFrame,
                                   incidencias: DataFrame, asignaciones: DataFrame, root: str,
                                   date: str | None = None, dry_run_root: str | None = None
                                   ) -> DataFrame:
    """Infrastructure system: flatten the three collections into five tables
    (commas in descriptions replaced by ';'), then snapshot them. Empty tables
    get a header-only file, or none in a dry run. The incident documents feed
    three outputs, so they are cached for the duration of the writes."""
    incidencias = incidencias.persist()
    try:
        flat = reshape.flatten_infrastructure(recursos, incidencias, asignaciones,
                                              scrub_descriptions=True)
        return ingest_tables(spark, flat, root, "ms3", date,
                             "skip" if dry_run_root else "header", dry_run_root)
    finally:
        incidencias.unpersist()


def ingest_passenger_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_passenger_snapshot(spark, source_tables(spark, source_dir, PASSENGER_TABLES),
                                     scratch_path(spark, "lake"))


def ingest_flight_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_flight_snapshot(spark, source_tables(spark, source_dir, FLIGHT_TABLES),
                                  scratch_path(spark, "lake"))


def ingest_infrastructure_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    docs = {n: read_table(spark, source_dir, n)
            for n in ("recursos", "incidencias", "asignaciones")}
    return ingest_infrastructure_snapshot(spark, docs["recursos"], docs["incidencias"],
                                          docs["asignaciones"], scratch_path(spark, "lake"))


def ingest_lake(spark: SparkSession, source_dir: str, root: str, date: str | None = None,
                dry_run_root: str | None = None) -> DataFrame:
    """Snapshot all three systems from a folder of source tables for one run date:
    ``sistema, tabla, filas, ruta``."""
    docs = {n: read_table(spark, source_dir, n)
            for n in ("recursos", "incidencias", "asignaciones")}
    parts = [
        ingest_passenger_snapshot(spark, source_tables(spark, source_dir, PASSENGER_TABLES),
                                  root, date, dry_run_root).withColumn("sistema", F.lit("ms1")),
        ingest_flight_snapshot(spark, source_tables(spark, source_dir, FLIGHT_TABLES),
                               root, date, dry_run_root).withColumn("sistema", F.lit("ms2")),
        ingest_infrastructure_snapshot(spark, docs["recursos"], docs["incidencias"],
                                       docs["asignaciones"], root, date, dry_run_root)
        .withColumn("sistema", F.lit("ms3")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("sistema", "tabla", "filas", "ruta")


def ingest_lake_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ingest_lake(spark, source_dir, scratch_path(spark, "lake"))


def write_csv_snapshot(spark: SparkSession, df: DataFrame, root: str, system: str, table: str,
                       date: str, on_empty: str = "header") -> DataFrame:
    """Write one dated snapshot and return it read back under the declared schema.

    An empty table that is skipped has no file to read and comes back empty.
    """
    _, path = snapshots.write_snapshot(df, root, system, table, date, on_empty)
    if path is None:
        return spark.createDataFrame([], schemas.ALL_TABLES[table].struct())
    return snapshots.read_snapshot(spark, root, schemas.ALL_TABLES[table], date)


def write_csv_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_csv_snapshot(spark, read_table(spark, source_dir, "vuelo"),
                              scratch_path(spark, "lake"), "ms2", "vuelo", run_date())


def write_documents_jsonl(spark: SparkSession, docs: DataFrame, path: str,
                          schema) -> DataFrame:
    """Write a collection as JSON Lines and return it read back with ``schema``."""
    write_jsonl(docs, path)
    return read_documents(spark, path, schema)


def write_documents_jsonl_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_documents_jsonl(spark, read_table(spark, source_dir, "incidencias"),
                                 scratch_path(spark, "incidencias-jsonl"),
                                 schemas.with_store_id(schemas.INCIDENCIAS_DOC))


def read_document_collection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The resources collection read from its columnar copy with the declared schema."""
    return read_documents(spark, f"{source_dir.rstrip('/')}/recursos.parquet",
                          schemas.RECURSOS_DOC, format="parquet")


def flatten_infrastructure_local(spark: SparkSession, recursos_path: str,
                                 incidencias_path: str, asignaciones_path: str,
                                 out_dir: str) -> DataFrame:
    """JSON Lines collections to five CSV tables, free text kept intact.

    Writes ``<out_dir>/<table>.csv`` for each table and returns ``tabla, filas``.
    """
    recursos = read_documents(spark, recursos_path, schemas.RECURSOS_DOC)
    incidencias = read_documents(spark, incidencias_path, schemas.INCIDENCIAS_DOC).persist()
    asignaciones = read_documents(spark, asignaciones_path, schemas.ASIGNACIONES_DOC)
    try:
        flat = reshape.flatten_infrastructure(recursos, incidencias, asignaciones)
        manifest = []
        for name, df in flat.items():
            obs = Observation(f"flat_{name}")
            write_csv(df.observe(obs, F.count(F.lit(1)).alias("filas")),
                      f"{out_dir.rstrip('/')}/{name}.csv")
            manifest.append((name, int(obs.get["filas"])))
    finally:
        incidencias.unpersist()
    return spark.createDataFrame(manifest, "tabla string, filas bigint")


def load_lake_tables(spark: SparkSession, files: Mapping[str, str],
                     warehouse_root: str, database_prefix: str = "") -> DataFrame:
    """Typed load of lake CSVs into tables named ``<system>.<table>``.

    Each file is converted under its declared schema; a value that does not parse
    or fit, or an empty required field, fails the load with an error naming the
    table; all tables then stay as they were, since the new rows replace them only
    after every file has passed. Tables are stored as Parquet under databases
    located in ``warehouse_root``; ``database_prefix`` goes before the databases'
    names. Returns ``tabla, filas`` ordered by ``tabla``.
    """
    counts, checked = [], []
    for name, path in files.items():
        table = schemas.ALL_TABLES[name]
        text = read_csv_text(spark, path)
        missing = [c for c in table.column_names if c not in text.columns]
        if missing:
            raise LoadError(f"{table.qualified}: missing columns {missing}")
        obs = Observation(f"load_{name}")
        typed = cast_to_table(text, table, required=True).observe(obs, F.count(F.lit(1)).alias("filas"))
        try:
            path = scratch_path(spark, f"load-{name}")
            typed.write.parquet(path)
            checked.append((table, path))
        except Exception as exc:
            raise LoadError(f"load of {table.qualified} failed: {exc}") from exc
        counts.append((table.qualified, int(obs.get["filas"])))
    for table, path in checked:
        database = database_prefix + table.system
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
                  f"LOCATION '{warehouse_root.rstrip('/')}/{database}.db'")
        spark.read.parquet(path).write.mode("overwrite").format("parquet").saveAsTable(
            f"{database}.{table.name}")
    return spark.createDataFrame(sorted(counts), "tabla string, filas bigint")


# DuckDB statements of what the round trips must return, as independent checks.
WRITE_CSV_SNAPSHOT_SQL = """
SELECT id, num_vuelo, hora_programada, hora_real, estado, tipo, origen, destino,
       placa_aeronave, ruc_aerolinea
FROM vuelo
"""

WRITE_DOCUMENTS_JSONL_SQL = """
SELECT _id, id, gravedad, descripcion, tipo_incidencia, fecha_reporte, fecha_cierre,
       afecta_recursos, retrasa_vuelos
FROM incidencias
"""

READ_DOCUMENT_COLLECTION_SQL = """
SELECT id, nombre_tecnico_locacion, tipo, manga, radar FROM recursos
"""
