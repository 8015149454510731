"""Reshaping jobs against DuckDB SQL, plus hand-made document edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from aerolake import schemas
from aerolake.operators import reshape
from aerolake.plans import lake
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("flatten_resources", lake.flatten_resources_job, lake.FLATTEN_RESOURCES_SQL),
    ("project_incidents", lake.project_incidents_job, lake.PROJECT_INCIDENTS_SQL),
    ("explode_incident_resources", lake.explode_incident_resources_job,
     lake.EXPLODE_INCIDENT_RESOURCES_SQL),
    ("explode_incident_flights", lake.explode_incident_flights_job,
     lake.EXPLODE_INCIDENT_FLIGHTS_SQL),
    ("rename_assignments", lake.rename_assignments_job, lake.RENAME_ASSIGNMENTS_SQL),
    ("reconcile_flight_spelling", lake.reconcile_flight_spelling_job,
     lake.RECONCILE_FLIGHT_SPELLING_SQL),
    ("scrub_description_commas", lake.scrub_description_commas_job,
     lake.SCRUB_DESCRIPTION_COMMAS_SQL),
    ("parse_lake_timestamps", lake.parse_lake_timestamps_job, lake.PARSE_LAKE_TIMESTAMPS_SQL),
    ("format_iso_utc", lake.format_iso_utc_job, lake.FORMAT_ISO_UTC_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_reshape_matches_oracle(spark, odd_dir, name, job, sql):
    df = job(spark, odd_dir)
    names, expected = duck_rows(odd_dir, sql)
    assert df.columns == names
    assert_same_rows(df.collect(), expected)


def _incidents(spark, rows):
    return spark.createDataFrame(rows, schemas.with_store_id(schemas.INCIDENCIAS_DOC))


def test_explode_keeps_repeats_and_skips_empty_arrays(spark):
    rows = [
        ("a", 1, "Leve", "x", "t", "2026-08-01T00:00:00Z", None,
         [Row(recurso_id=5), Row(recurso_id=5)], None),
        ("b", 2, "Leve", "x", "t", "2026-08-01T00:00:00Z", "", [], []),
        ("c", 3, "Leve", "x", "t", "2026-08-01T00:00:00Z", None, None, [Row(vuelo_id=None)]),
    ]
    docs = _incidents(spark, rows)
    res = sorted(reshape.explode_incident_resources(docs).collect())
    assert [tuple(r) for r in res] == [(1, 5), (1, 5)]
    flights_ = [tuple(r) for r in reshape.explode_incident_flights(docs).collect()]
    assert flights_ == [(3, None)]
    assert reshape.project_incidents(docs).count() == 3


def test_flatten_resources_missing_subdocument(spark):
    docs = spark.createDataFrame(
        [("x", 1, "Puente A", "manga", None, None),
         ("y", 2, "Radar B", "radar", None, Row(rango_alcance=None, frecuencia="Banda L"))],
        schemas.with_store_id(schemas.RECURSOS_DOC))
    out = {r.id: r for r in reshape.flatten_resources(docs).collect()}
    assert out[1].estado_acople is None and out[1].rango_alcance is None
    assert out[2].frecuencia == "Banda L" and out[2].rango_alcance is None


def test_reconcile_flight_spelling_accepts_lake_names(spark, sf001):
    vuelo = spark.read.parquet(f"{sf001}/vuelo.parquet")
    lake_form = vuelo.withColumnsRenamed({"num_vuelo": "numero", "ruc_aerolinea": "aerolinea_ruc"})
    shuffled = lake_form.select(*reversed(lake_form.columns))
    out = reshape.reconcile_flight_spelling(shuffled)
    assert out.columns == schemas.VUELO.column_names
    assert out.exceptAll(vuelo).count() == 0 and vuelo.exceptAll(out).count() == 0
    both = lake_form.withColumn("num_vuelo", lake_form["numero"])
    with pytest.raises(ValueError):
        reshape.reconcile_flight_spelling(both)


def test_scrub_keeps_length_and_removes_commas(spark, sf01):
    out = lake.scrub_description_commas_job(spark, sf01)
    src = spark.read.parquet(f"{sf01}/incidencias.parquet")
    joined = out.join(src.select("_id", src.descripcion.alias("orig")), "_id")
    bad = joined.where("instr(descripcion, ',') > 0 OR length(descripcion) <> length(orig)")
    assert bad.count() == 0
