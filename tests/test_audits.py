"""Audits of the lake tables against DuckDB SQL, on clean and odd tables."""

from __future__ import annotations

import os

import pytest

from aerolake.operators import quality
from aerolake.plans import audits
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    ("duplicate_keys", audits.duplicate_keys_job, audits.DUPLICATE_KEYS_SQL, [0, 1]),
    ("null_violations", audits.null_violations_job, audits.NULL_VIOLATIONS_SQL, [0, 1]),
    ("type_violations", audits.type_violations_job, audits.TYPE_VIOLATIONS_SQL, [0, 1, 2]),
    ("orphan_references", audits.orphan_references_job, audits.ORPHAN_REFERENCES_SQL, [0, 1]),
    ("table_row_counts", audits.table_row_counts_job, audits.TABLE_ROW_COUNTS_SQL, [0]),
    ("lake_quality_report", audits.lake_quality_report_job, audits.LAKE_QUALITY_REPORT_SQL,
     [0, 1, 2]),
    ("duplicate_passenger_documents", audits.duplicate_passenger_documents_job,
     audits.DUPLICATE_PASSENGER_DOCUMENTS_SQL, [0, 1]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd_dir"])
def test_audit_matches_oracle(spark, request, which, name, job, sql, key):
    source = request.getfixturevalue(which)
    df = job(spark, source)
    names, expected = duck_rows(source, sql)
    assert df.columns == names
    assert_same_rows(df.collect(), expected, key=key)


def test_raw_lake_audit_agrees_with_source_audit_and_finds_bad_text(spark, sf001, tmp_dir):
    from aerolake.plans import ingest
    from aerolake.sources import snapshots

    ingest.ingest_lake(spark, sf001, tmp_dir, "2026-09-30")
    from_lake = {(r.tabla, r.regla, r.columna): r.filas
                 for r in audits.audit_lake_snapshot(spark, tmp_dir).collect()}
    from_sources = {(r.tabla, r.regla, r.columna): r.filas
                    for r in audits.lake_quality_report_job(spark, sf001).collect()}
    assert from_lake == from_sources
    # A later snapshot of the aircraft table with made-up broken values.
    path = snapshots.snapshot_path(tmp_dir, "ms2", "aeronave", "2026-10-01")
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write("placa,modelo,fabricante,capacidad,clase\n"
                 "PX-9,A320,Airbus,muchos,C\nPX-9,A320,Airbus,3000000000,C\n,A320,Airbus,180,C\n")
    found = {(r.tabla, r.regla, r.columna): r.filas
             for r in audits.audit_lake_snapshot(spark, tmp_dir).collect()
             if r.tabla == "aeronave"}
    assert found == {("aeronave", "formato", "capacidad"): 1,
                     ("aeronave", "entero", "capacidad"): 1,
                     ("aeronave", "nulo", "placa"): 1,
                     ("aeronave", "clave_duplicada", "placa"): 2}


def test_keys_are_shuffled_once_for_duplicates_and_references(spark, tmp_dir):
    tables = {}
    for name, keys in (("parent", [1, 1, 2, None]), ("child", [1, 3, 3, 4, None])):
        spark.createDataFrame([(k,) for k in keys], "id long").write.parquet(f"{tmp_dir}/{name}")
        tables[name] = spark.read.parquet(f"{tmp_dir}/{name}")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        repeated = quality.duplicate_keys(tables, {"parent": ["id"], "child": ["id"]})
        orphans = quality.orphan_references(tables, [("child", "id", "parent", "id")])
        both = repeated.select("tabla", "veces").unionAll(orphans.select("padre", "huerfanos"))
        assert sorted(map(tuple, both.collect())) == [("child", 2), ("parent", 2), ("parent", 3)]
        plan = both._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("ReusedExchange") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
