"""Loading despite bad rows: cascading rejection, repeated documents and counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aerolake import schemas
from aerolake.plans import audits, clean
from aerolake.sources.tables import read_table
from tests.oracle import assert_same_rows, duck_rows

NOON = dt.datetime(2026, 8, 1, 12, tzinfo=dt.timezone.utc)


def _sources(spark):
    rows = {
        "persona": [(1, "Ana", "Paz", NOON.date()), (2, "Leo", "x" * 51, NOON.date()), (3, "", "Sol", NOON.date())],
        "pasajero": [(1, "DNI", "11111111", 1), (2, "DNI", "22222222", 1), (3, "DNI", "3", 1)],
        "categoria_migratoria": [(1, "Nacional", Decimal("20.00"))],
        "aerolinea": [("10", "Sur", "Una")],
        "aeronave": [("PX-1", "M", "F", 100, "C")],
        "vuelo": [(7, "S1", NOON, None, "Programado", "Nacional", "LIM", "CUZ", "PX-1", "10"),
                  (8, "S2", NOON, None, "Programado", "Nacional", "LIM", "CUZ", "PX-1", "99")],
        "ticket": [(20, Decimal("50.00"), NOON.date(), "Emitido", 7, 1), (21, Decimal("50.00"), NOON.date(), "Emitido", 8, 1),
                   (22, Decimal("50.00"), NOON.date(), "Emitido", 7, 2)],
        "checkin": [(20, NOON, "C01", True), (21, NOON, "C01", True), (22, NOON, "C01", False)],
        "equipaje": [("B1", Decimal("10.00"), 1, 7), ("B2", Decimal("10.00"), 1, 8)],
    }
    out = {n: spark.createDataFrame(r, schemas.ALL_TABLES[n].struct()) for n, r in rows.items()}
    resource = schemas.with_store_id(schemas.RECURSOS_DOC)
    out["recursos"] = spark.createDataFrame(
        [("a", 5, "Old", "manga", None, None), ("b", 5, "New", "manga", ("Libre", Decimal("9.50"), "C"), None)], resource)
    out["incidencias"] = spark.createDataFrame([
        ("a", 9, "Alta", "first", "Otro", "2026-08-01T00:00:00Z", None, [(5,)], [(7,), (7,), (8,)]),
        ("b", 9, "Alta", "again", "Otro", "2026-08-01T00:00:00Z", "", [(5,), (5,), (6,)], [(7,), (8,)]),
        ("c", 10, "Alta", "no date", "Otro", "yesterday", None, [(5,)], None)], schemas.with_store_id(schemas.INCIDENCIAS_DOC))
    out["asignaciones"] = spark.createDataFrame(
        [("a", 7, 5), ("b", 7, 5), ("c", 8, 5)], schemas.with_store_id(schemas.ASIGNACIONES_DOC))
    return out


def test_rejection_follows_the_references(spark, tmp_dir):
    report = {r[0]: tuple(r)[1:] for r in clean.load_clean_lake(spark, _sources(spark), tmp_dir).collect()}
    assert report == {
        "ms1.categoria_migratoria": (1, 0, 0, 1), "ms1.persona": (3, 0, 2, 1), "ms1.pasajero": (3, 0, 2, 1),
        "ms1.ticket": (3, 0, 2, 1), "ms1.checkin": (3, 0, 2, 1), "ms1.equipaje": (2, 0, 1, 1),
        "ms2.aerolinea": (1, 0, 0, 1), "ms2.aeronave": (1, 0, 0, 1), "ms2.vuelo": (2, 0, 1, 1),
        "ms3.recurso": (2, 1, 0, 1), "ms3.incidencia": (3, 1, 1, 1), "ms3.asignacion": (3, 1, 1, 1),
        "ms3.incidencia_afecta_recurso": (5, 2, 2, 1), "ms3.incidencia_retrasa_vuelo": (5, 3, 1, 1)}
    why = {n: {(r[0], r["motivo"]) for r in clean.read_clean_table(spark, tmp_dir, n, state=clean.ASIDE).collect()}
           for n in ("persona", "vuelo", "ticket", "checkin", "incidencia")}
    assert why["persona"] == {(2, "longitud:apellido"), (3, "nulo:nombre")}
    assert why["vuelo"] == {(8, "huerfano:ruc_aerolinea")}
    assert why["ticket"] == {(21, "huerfano:id_vuelo"), (22, "huerfano:id_persona")}
    assert why["checkin"] == {(21, "huerfano:id_ticket"), (22, "huerfano:id_ticket")}
    assert why["incidencia"] == {(10, "formato:fecha_reporte")}
    assert clean.read_clean_table(spark, tmp_dir, "recurso").first()["nombre_tecnico_locacion"] == "New"


def test_counts_match_sql_and_kept_tables_are_clean(spark, sf001, tmp_dir):
    names = clean.RELATIONAL_SOURCES + clean.DOCUMENT_SOURCES
    report = clean.load_clean_lake(spark, {n: read_table(spark, sf001, n) for n in names}, tmp_dir)
    columns, expected = duck_rows(sf001, clean.LOAD_CLEAN_LAKE_SQL)
    assert report.columns == columns
    assert_same_rows(report.collect(), expected, tol=0)
    kept = {t.name: clean.read_clean_table(spark, tmp_dir, t.name) for t in schemas.AUDITED_TABLES}
    assert audits.lake_quality_report(kept).count() == 0
    person = read_table(spark, sf001, "persona")
    assert kept["persona"].exceptAll(person).count() == 0


def test_repeated_and_null_rows_leave_clean_tables(spark, odd_dir, tmp_dir):
    names = clean.RELATIONAL_SOURCES + clean.DOCUMENT_SOURCES
    report = clean.load_clean_lake(spark, {n: read_table(spark, odd_dir, n) for n in names}, tmp_dir).collect()
    assert all(r["leidas"] == r["repetidas"] + r["apartadas"] + r["conservadas"] for r in report)
    kept = {t.name: clean.read_clean_table(spark, tmp_dir, t.name) for t in schemas.AUDITED_TABLES}
    assert audits.lake_quality_report(kept).count() == 0


def test_empty_tables(spark, tmp_dir):
    empty = {n: df.limit(0) for n, df in _sources(spark).items()}
    report = clean.load_clean_lake(spark, empty, tmp_dir).collect()
    assert len(report) == 14 and all(tuple(r)[1:] == (0, 0, 0, 0) for r in report)


def test_tables_are_not_shuffled_to_drop_a_few_repeated_keys(spark, tmp_dir):
    spark.range(50_000).selectExpr("if(id = 7, 8, id) id", "uuid() name").write.parquet(tmp_dir + "/table")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        unique = clean.one_per_key(spark.read.parquet(tmp_dir + "/table"), ["id"])
        assert unique.count() == 49_999
        assert "SortMergeJoin" not in unique._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
