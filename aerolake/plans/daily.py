"""The production run of one date: snapshot the sources, report from the snapshot, publish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from aerolake.plans import catalog, ingest, lake_reports
from aerolake.plans.incidents import PERIOD_END
from aerolake.plans.lake import DOCUMENT_SOURCES, RELATIONAL_SOURCES
from aerolake.plans.views import EXPORT_NAMES
from aerolake.session import scratch_path
from aerolake.sources import snapshots
from aerolake.sources.tables import table_path


def report_path(root: str, date: str, name: str) -> str:
    """Where the run of a date stores one report."""
    return f"{root.rstrip('/')}/reportes/{date}/{name}"


def check_sources(spark: SparkSession, source_dir: str) -> None:
    """Fail with the names of all source tables that are missing."""
    missing = [n for n in RELATIONAL_SOURCES + DOCUMENT_SOURCES
               if not snapshots.path_exists(spark, table_path(source_dir, n))]
    if missing:
        raise FileNotFoundError(f"missing source tables in {source_dir}: {', '.join(missing)}")


def daily_lake_run(spark: SparkSession, source_dir: str, root: str, date: str | dt.date | None = None,
                   days: int = 7, tipo: str = "Internacional", as_of=None) -> DataFrame:
    """Snapshot all three systems for ``date`` (default today, UTC) and store the five lake reports.

    The reports read that date's snapshot alone. They are computed and stored aside
    first and replace the date's earlier reports only when all five are complete; a
    missing source table stops the run before anything is written. Other dates are
    never touched. Returns ``reporte, filas``.
    """
    check_sources(spark, source_dir)
    day = ingest.run_date(date)
    ingest.ingest_lake(spark, source_dir, root, day)
    reports = dict(zip(EXPORT_NAMES, (
        lake_reports.resource_failures_lake(spark, root, as_of, days, date=day),
        lake_reports.delay_distribution_lake(spark, root, tipo, date=day),
        lake_reports.fuel_incidents_by_airline_lake(spark, root, date=day),
        lake_reports.fee_revenue_by_category_lake(spark, root, date=day),
        lake_reports.peak_hour_delays_view(spark, root, date=day)), strict=True))
    staging = scratch_path(spark, f"reports-{day}")
    written = catalog.export_reports(reports, staging)
    for name, report in reports.items():
        complete = spark.read.schema(report.schema).parquet(f"{staging}/{name}")
        complete.write.mode("overwrite").parquet(report_path(root, day, name))
    return spark.createDataFrame(written, "reporte string, filas bigint")


def daily_lake_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_lake_run(spark, source_dir, scratch_path(spark, "lake"), as_of=PERIOD_END)
