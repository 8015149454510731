"""The reports over raw lake snapshots, by value, on a small lake worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from aerolake import schemas
from aerolake.plans import audits, ingest, lake_reports
from aerolake.sources.snapshots import write_snapshot

DAY = "2026-09-30"
ROWS = {
    "vuelo": [
        # 15 min 30 s is 15 whole minutes, so not late; 16 minutes is.
        ("1", "AA1", "2026-09-01T06:30:00Z", "2026-09-01T06:45:30Z", "Aterrizado", "Internacional", "A"),
        ("2", "AA2", "2026-09-01T07:00:00Z", "2026-09-01T07:16:00Z", "Aterrizado", "Internacional", "A"),
        ("3", "BB3", "2026-09-01T19:00:00Z", None, "Retrasado", "Nacional", "B"),
        ("4", "BB4", "2026-09-01T12:00:00Z", "2026-09-01T12:10:00Z", "Cancelado", "Internacional", "B"),
        ("5", "BB5", "2026-09-01T12:00:00Z", "2026-09-01T11:50:30Z", "Aterrizado", "Internacional", "B"),
    ],
    "aerolinea": [("A", "Alfa", "X"), ("B", "Beta", "Y")],
    "recurso": [("8", "Puente 8", "manga")],
    # Incident 1 was imported twice; the link names only its id.
    "incidencia": [
        ("1", "Critica", "uno", "Otro", "2026-09-28T10:00:00Z", "2026-09-28T11:30:30Z"),
        ("1", "Critica", "uno", "Otro", "2026-09-28 10:00:00+00:00", None),
        ("2", "Leve", "dos", "Falta_Combustible", "2026-09-01T10:00:00Z", None),
    ],
    "incidencia_afecta_recurso": [("1", "8"), ("2", "8")],
    "incidencia_retrasa_vuelo": [("2", "1")],
    "categoria_migratoria": [("1", "Nacional", "12.50"), ("2", "Internacional", "37.50")],
    "pasajero": [("100", "DNI", "1", "1"), ("101", "DNI", "2", "2")],
    "ticket": [("1", "90.00", "2026-08-01", "Embarcado", "1", "100"),
               ("2", "90.00", "2026-08-01", "Check-in", "2", "101"),
               ("3", "90.00", "2026-08-01", "Emitido", "2", "101"),
               ("4", "90.00", "2026-08-01", "Embarcado", "4", "101")],
}
COLUMNS = {
    "vuelo": ["id", "num_vuelo", "hora_programada", "hora_real", "estado", "tipo", "ruc_aerolinea"],
    "recurso": ["id", "nombre_tecnico_locacion", "tipo"],
}


@pytest.fixture
def lake(spark, tmp_dir):
    for name, rows in ROWS.items():
        table = schemas.ALL_TABLES[name]
        given = COLUMNS.get(name, table.column_names)
        full = [tuple(dict(zip(given, row)).get(c, "x") for c in table.column_names)
                for row in rows]
        df = spark.createDataFrame(full, ", ".join(f"{c} string" for c in table.column_names))
        write_snapshot(df, tmp_dir, table.system, name, DAY)
    return tmp_dir


def test_peak_hour_view(spark, lake):
    got = {tuple(r[c] for c in ("franja", "tipo", "vuelos", "vuelos_retrasados", "pct_retrasados",
                                "retraso_promedio_min", "retraso_p90_min"))
           for r in lake_reports.peak_hour_delays_view(spark, lake).collect()}
    assert got == {("HORA PUNTA (06-09h)", "Internacional", 2, 1, 50.0, 15.5, 16.0),
                   ("HORA PUNTA (18-21h)", "Nacional", 1, 1, 100.0, None, None),
                   ("NO PUNTA", "Internacional", 1, 0, 0.0, -9.0, -9.0)}


def test_delay_distribution(spark, lake):
    rows = lake_reports.delay_distribution_lake(spark, lake).collect()
    assert {r.grupo for r in rows} == {"GLOBAL", "POR FRANJA"}
    whole = next(r for r in rows if r.grupo == "GLOBAL")
    assert whole.retraso_promedio_min == 7.33 and 16.0 in tuple(whole)


def test_resource_failures_pair_links_with_every_copy(spark, lake):
    as_of = dt.datetime(2026, 9, 30, tzinfo=dt.timezone.utc)
    rows = lake_reports.resource_failures_lake(spark, lake, as_of).collect()
    assert [tuple(r) for r in rows] == [(8, "manga", "Puente 8", 2, 8, 2, 1, 50.0, 90.0)]


def test_fuel_incidents_and_fees(spark, lake):
    fuel = lake_reports.fuel_incidents_by_airline_lake(spark, lake).collect()
    assert [tuple(r) for r in fuel] == [("A", "Alfa", "X", 2, 1, 1, 500.0, 50.0),
                                        ("B", "Beta", "Y", 3, 0, 0, 0.0, 0.0)]
    fees = lake_reports.fee_revenue_by_category_lake(spark, lake).collect()
    assert [(r.categoria, r.pasajeros, float(r.recaudacion_soles)) for r in fees] == [
        ("Internacional", 1, 37.5), ("Nacional", 1, 12.5)]


def test_audit_reports_tables_without_a_snapshot(spark, lake):
    found = {(r.tabla, r.regla, r.columna): r.filas
             for r in audits.audit_lake_snapshot(spark, lake).collect()}
    assert found["persona", "tabla_ausente", None] == 1
    assert ("ticket", "tabla_ausente", None) not in found
    assert found["pasajero", "huerfano", "id_persona"] == 2


def test_ingest_needs_every_source_table(spark, sf001, tmp_dir):
    spark.read.parquet(f"{sf001}/persona.parquet").limit(5).write.parquet(
        f"{tmp_dir}/persona.parquet")
    with pytest.raises(AnalysisException):
        ingest.source_tables(spark, tmp_dir, ingest.PASSENGER_TABLES)
    assert ingest.source_tables(spark, tmp_dir, ingest.OPTIONAL_TABLES) == {}
