"""The lake tables as DataFrames, and the reshaping jobs over the source tables.

The passenger and flight systems arrive as relational tables; the infrastructure
system arrives as three document collections and is flattened into five tables.
``lake_tables`` returns all fourteen audited tables as lazy DataFrames, so audits
and reports compose them into one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.functions.time import format_iso_utc, parse_timestamp
from aerolake.operators import reshape
from aerolake.sources.tables import read_table

RELATIONAL_SOURCES = ("persona", "pasajero", "ticket", "checkin", "equipaje",
                      "categoria_migratoria", "aerolinea", "aeronave", "vuelo")
DOCUMENT_SOURCES = ("recursos", "incidencias", "asignaciones")


def lake_tables(spark: SparkSession, source_dir: str,
                scrub_descriptions: bool = False) -> dict[str, DataFrame]:
    """The fourteen lake tables: nine relational ones as given, five flattened."""
    tables = {n: read_table(spark, source_dir, n) for n in RELATIONAL_SOURCES}
    docs = {n: read_table(spark, source_dir, n) for n in DOCUMENT_SOURCES}
    tables.update(reshape.flatten_infrastructure(docs["recursos"], docs["incidencias"],
                                                 docs["asignaciones"], scrub_descriptions))
    return tables


def flatten_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.flatten_resources(read_table(spark, source_dir, "recursos"))


def project_incidents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.project_incidents(read_table(spark, source_dir, "incidencias"))


def explode_incident_resources_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.explode_incident_resources(read_table(spark, source_dir, "incidencias"))


def explode_incident_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.explode_incident_flights(read_table(spark, source_dir, "incidencias"))


def rename_assignments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.rename_assignments(read_table(spark, source_dir, "asignaciones"))


def reconcile_flight_spelling_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reshape.reconcile_flight_spelling(read_table(spark, source_dir, "vuelo"))


def scrub_description_commas(incidencias: DataFrame) -> DataFrame:
    """Incident descriptions with every comma replaced by ';'."""
    return reshape.scrub_delimiter(incidencias.select("_id", "id", "descripcion"),
                                   ["descripcion"])


def scrub_description_commas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return scrub_description_commas(read_table(spark, source_dir, "incidencias"))


def parse_lake_timestamps(incidencias: DataFrame) -> DataFrame:
    """Incident report and closing times as UTC instants; other text is null."""
    return incidencias.select("_id", "id",
                              parse_timestamp("fecha_reporte").alias("fecha_reporte"),
                              parse_timestamp("fecha_cierre").alias("fecha_cierre"))


def parse_lake_timestamps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_lake_timestamps(read_table(spark, source_dir, "incidencias"))


def format_flight_times(vuelo: DataFrame) -> DataFrame:
    """Flight times as ISO-8601 UTC text, the form of the source files."""
    return vuelo.select("id", format_iso_utc("hora_programada").alias("hora_programada_txt"),
                        format_iso_utc("hora_real").alias("hora_real_txt"))


def format_iso_utc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_flight_times(read_table(spark, source_dir, "vuelo"))


def preview_table(df: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows, in no particular order, to check a table is readable."""
    return df.limit(n)


def preview_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_table(read_table(spark, source_dir, "vuelo"))


_PARSE = ("coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMP, "
          "try_strptime({c}, '%Y-%m-%d %H:%M:%S+00:00')::TIMESTAMP)")

FLATTEN_RESOURCES_SQL = """
SELECT id, nombre_tecnico_locacion, tipo, manga.estado_acople AS estado_acople,
       manga.longitud AS longitud, manga.clase_max AS clase_max,
       radar.rango_alcance AS rango_alcance, radar.frecuencia AS frecuencia
FROM recursos
"""

PROJECT_INCIDENTS_SQL = """
SELECT id, gravedad, descripcion, tipo_incidencia, fecha_reporte, fecha_cierre FROM incidencias
"""

EXPLODE_INCIDENT_RESOURCES_SQL = """
SELECT id AS id_incidencia, e.recurso_id AS id_recurso
FROM (SELECT id, unnest(afecta_recursos) AS e FROM incidencias)
"""

EXPLODE_INCIDENT_FLIGHTS_SQL = """
SELECT id AS id_incidencia, e.vuelo_id AS id_vuelo
FROM (SELECT id, unnest(retrasa_vuelos) AS e FROM incidencias)
"""

RENAME_ASSIGNMENTS_SQL = "SELECT vuelo_id AS id_vuelo, recurso_id AS id_recurso FROM asignaciones"

RECONCILE_FLIGHT_SPELLING_SQL = """
SELECT id, num_vuelo, hora_programada, hora_real, estado, tipo, origen, destino,
       placa_aeronave, ruc_aerolinea
FROM vuelo
"""

SCRUB_DESCRIPTION_COMMAS_SQL = """
SELECT _id, id, replace(descripcion, ',', ';') AS descripcion FROM incidencias
"""

PARSE_LAKE_TIMESTAMPS_SQL = f"""
SELECT _id, id, {_PARSE.format(c='fecha_reporte')} AS fecha_reporte,
       {_PARSE.format(c='fecha_cierre')} AS fecha_cierre
FROM incidencias
"""

FORMAT_ISO_UTC_SQL = """
SELECT id, strftime(hora_programada AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
           AS hora_programada_txt,
       strftime(hora_real AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS hora_real_txt
FROM vuelo
"""
