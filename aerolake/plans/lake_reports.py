"""The operational reports computed from the raw lake snapshots.

The lake holds CSV text: timestamps as ISO text in either form, empty fields for
null, and the flight table possibly spelled ``numero`` / ``aerolinea_ruc``.
Each report reads the chosen snapshot of its tables, applies the declared types
leniently (text that does not parse is null and drops where the report needs
it), and runs the same plan as over the typed source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.plans import fees, flights, incidents, views
from aerolake.plans.catalog import create_views, register_lake
from aerolake.sources.csv import read_csv_text
from aerolake.sources.snapshots import read_snapshot, resolve_date, snapshot_dates, snapshot_path

FLIGHT_RENAMES = dict(schemas.FLIGHT_LAKE_SPELLING)


def lake_table(spark: SparkSession, root: str, name: str, date: str = "latest") -> DataFrame:
    """One lake table, typed leniently, under its canonical column names.

    Ingestion writes no files for an empty passenger table. So a table without files
    for a given date is empty if the flight system was copied on that date.
    """
    table = schemas.ALL_TABLES[name]
    if (date != "latest" and date not in snapshot_dates(spark, root, table.system, name)
            and date in snapshot_dates(spark, root, "ms2", "vuelo")):
        return spark.createDataFrame([], table.struct())
    renames = FLIGHT_RENAMES if name == "vuelo" else None
    return read_snapshot(spark, root, table, date, renames, fail_fast=False)


def _incidents_as_text(spark: SparkSession, root: str, date: str) -> DataFrame:
    """The incident snapshot with its timestamps kept as the file's text."""
    chosen = resolve_date(spark, root, "ms3", "incidencia", date)
    text = read_csv_text(spark, snapshot_path(root, "ms3", "incidencia", chosen), False)
    return text.select(F.col("id").try_cast("long").alias("id"), "gravedad", "descripcion",
                       "tipo_incidencia", "fecha_reporte", "fecha_cierre")


def resource_failures_lake(spark: SparkSession, root: str, as_of=None, days: int = 7,
                           limit: int = 10, date: str = "latest") -> DataFrame:
    """Resource ranking from the lake: text timestamps, whole-minute repair times,
    and the run time as default reference."""
    links = incidents.incident_resource_links_from_tables(
        _incidents_as_text(spark, root, date),
        lake_table(spark, root, "incidencia_afecta_recurso", date), days, as_of)
    return incidents.rank_resource_failures(links, lake_table(spark, root, "recurso", date),
                                            limit, whole=True)


def delay_distribution_lake(spark: SparkSession, root: str, tipo: str = "Internacional",
                            date: str = "latest") -> DataFrame:
    """Delay distribution in the lake dialect: overall and by part of day, sample
    deviation, approximate percentiles, whole-minute delays, ordered by level and
    category, no limit."""
    return flights.delay_distribution(
        lake_table(spark, root, "vuelo", date), None, tipo, airline_level=False, sample=True,
        approximate=True, whole=True, limit=None, order="categoria")


def fuel_incidents_by_airline_lake(spark: SparkSession, root: str,
                                   tipo_incidencia: str = incidents.FUEL_SHORTAGE,
                                   date: str = "latest") -> DataFrame:
    """Fuel-incident airline ranking from the lake's flattened tables."""
    fuel = (lake_table(spark, root, "incidencia", date)
            .where(F.col("tipo_incidencia") == F.lit(tipo_incidencia))
            .select(F.col("id").alias("id_incidencia")))
    delayed = lake_table(spark, root, "incidencia_retrasa_vuelo", date).join(
        fuel, "id_incidencia", "left_semi")
    return incidents.fuel_incidents_by_airline(lake_table(spark, root, "aerolinea", date),
                                               lake_table(spark, root, "vuelo", date), delayed)


def fee_revenue_by_category_lake(spark: SparkSession, root: str,
                                 date: str = "latest") -> DataFrame:
    """Fee revenue per category from the lake's passenger and flight snapshots."""
    return fees.fee_revenue_by_category(
        lake_table(spark, root, "ticket", date), lake_table(spark, root, "pasajero", date),
        lake_table(spark, root, "categoria_migratoria", date),
        lake_table(spark, root, "vuelo", date))


def peak_hour_delays_view(spark: SparkSession, root: str, date: str = "latest") -> DataFrame:
    """Register the lake and create ``vw_retrasos_hora_punta``; return its rows."""
    register_lake(spark, root, date=date, tables=[schemas.VUELO])
    create_views(spark, {"vw_retrasos_hora_punta": views.RETRASOS_HORA_PUNTA_SELECT})
    return spark.table("vw_retrasos_hora_punta")
