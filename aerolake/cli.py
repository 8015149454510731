"""Command line: run one job over a folder of source tables, then show its result
or write it.

    python -m aerolake.cli peak_hour_delays /data/airport --show 20
    spark-submit aerolake/cli.py lake_quality_report /data/airport --out /reports/calidad
    python -m aerolake.cli ingest_lake /data/airport --lake-root s3a://lago --date 2026-09-30
    python -m aerolake.cli audit_lake_snapshot - --lake-root s3a://lago
    python -m aerolake.cli resource_failures /data/airport --days 30 --as-of 2026-09-30
    python -m aerolake.cli delay_distribution_lake - --lake-root s3a://lago --flight-type Nacional
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from aerolake.plans import (
    audits,
    catalog,
    fees,
    flights,
    incidents,
    ingest,
    lake,
    lake_reports,
    validation,
    views,
)
from aerolake.session import build_session
from aerolake.sources.tables import read_table
from aerolake.synth import dataset

JOBS = {
    "peak_hour_delays": flights.peak_hour_delays_job,
    "classify_flights": flights.classify_flights_job,
    "delay_percentiles_approx": flights.delay_percentiles_approx_job,
    "delay_by_route": flights.delay_by_route_job,
    "fee_revenue_by_category": fees.fee_revenue_by_category_job,
    "fuel_incidents_by_airline": incidents.fuel_incidents_by_airline_job,
    "duplicate_keys": audits.duplicate_keys_job,
    "duplicate_passenger_documents": audits.duplicate_passenger_documents_job,
    "null_violations": audits.null_violations_job,
    "type_violations": audits.type_violations_job,
    "orphan_references": audits.orphan_references_job,
    "table_row_counts": audits.table_row_counts_job,
    "lake_quality_report": audits.lake_quality_report_job,
    "flatten_resources": lake.flatten_resources_job,
    "project_incidents": lake.project_incidents_job,
    "explode_incident_resources": lake.explode_incident_resources_job,
    "explode_incident_flights": lake.explode_incident_flights_job,
    "rename_assignments": lake.rename_assignments_job,
    "ingest_lake": ingest.ingest_lake_job,
    "ingest_passenger_snapshot": ingest.ingest_passenger_snapshot_job,
    "ingest_flight_snapshot": ingest.ingest_flight_snapshot_job,
    "ingest_infrastructure_snapshot": ingest.ingest_infrastructure_snapshot_job,
    "load_relational_tables": catalog.load_relational_tables_job,
    "create_report_views": views.create_report_views_job,
    "export_reports": views.export_reports_job,
    "generate_airport_dataset": dataset.generate_airport_dataset_job,
    "local_validation_run": validation.local_validation_run_job,
}


# Reports with options of their own: (spark, parsed arguments).
REPORTS = {
    "resource_failures": lambda spark, args: incidents.resource_failures(
        read_table(spark, args.source_dir, "incidencias"),
        read_table(spark, args.source_dir, "recursos"), args.days, args.as_of),
    "recent_incidents": lambda spark, args: incidents.recent_incidents(
        read_table(spark, args.source_dir, "incidencias"), args.days, args.as_of),
    "delay_distribution": lambda spark, args: flights.delay_distribution(
        read_table(spark, args.source_dir, "vuelo"),
        read_table(spark, args.source_dir, "aerolinea"), args.flight_type),
}

# Jobs that work on a lake root: (spark, parsed arguments).
LAKE_JOBS = {
    "ingest_lake": lambda spark, args: ingest.ingest_lake(
        spark, args.source_dir, args.lake_root, args.date),
    "audit_lake_snapshot": lambda spark, args: audits.audit_lake_snapshot(
        spark, args.lake_root, args.date or "latest"),
    "resource_failures_lake": lambda spark, args: lake_reports.resource_failures_lake(
        spark, args.lake_root, args.as_of, args.days, date=args.date or "latest"),
    "delay_distribution_lake": lambda spark, args: lake_reports.delay_distribution_lake(
        spark, args.lake_root, args.flight_type, args.date or "latest"),
    "fuel_incidents_by_airline_lake": lambda spark, args:
        lake_reports.fuel_incidents_by_airline_lake(
            spark, args.lake_root, date=args.date or "latest"),
    "fee_revenue_by_category_lake": lambda spark, args: lake_reports.fee_revenue_by_category_lake(
        spark, args.lake_root, args.date or "latest"),
    "peak_hour_delays_view": lambda spark, args: lake_reports.peak_hour_delays_view(
        spark, args.lake_root, args.date or "latest"),
}


def _instant(text: str) -> dt.datetime:
    """An ISO date or time; UTC unless it names another zone."""
    at = dt.datetime.fromisoformat(text)
    return at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="aerolake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({*JOBS, *REPORTS, *LAKE_JOBS}))
    parser.add_argument("source_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--lake-root", default=None,
                        help="lake root: written by ingest_lake, read by the other lake jobs")
    parser.add_argument("--date", default=None, help="snapshot date, YYYY-MM-DD")
    parser.add_argument("--days", type=int, default=7, help="length of the incident window")
    parser.add_argument("--as-of", type=_instant, default=None,
                        help="end of the incident window, ISO text; now by default")
    parser.add_argument("--flight-type", default="Internacional",
                        choices=["Nacional", "Internacional"], help="flights of the delay reports")
    args = parser.parse_args(argv)
    spark = build_session(f"aerolake-{args.job}", master=args.master)
    if args.job in LAKE_JOBS:
        if not args.lake_root:
            parser.error(f"{args.job} needs --lake-root")
        result = LAKE_JOBS[args.job](spark, args)
    elif args.job in REPORTS:
        result = REPORTS[args.job](spark, args)
    else:
        result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
