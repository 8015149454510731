"""The preview and the end-to-end local validation run."""

from __future__ import annotations

from aerolake.plans import lake


def test_preview_rows_are_table_rows(spark, sf001):
    vuelo = spark.read.parquet(f"{sf001}/vuelo.parquet")
    preview = lake.preview_table(vuelo, 10)
    rows = preview.collect()
    assert len(rows) == 10 and len({r.id for r in rows}) == 10
    assert preview.exceptAll(vuelo).count() == 0
    assert lake.preview_table(vuelo.limit(3), 10).count() == 3


def test_command_line_writes_a_job_result(spark, sf001, tmp_dir):
    from aerolake import cli

    out = f"{tmp_dir}/q5"
    assert cli.main(["peak_hour_delays", sf001, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == 6 and "pct_retrasados" in back.columns


def test_command_line_lake_jobs(spark, sf001, tmp_dir):
    from aerolake import cli

    lake = f"{tmp_dir}/lago"
    assert cli.main(["ingest_lake", sf001, "--lake-root", lake, "--date", "2026-09-30",
                     "--out", f"{tmp_dir}/manifest"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/manifest").count() == 14
    assert cli.main(["audit_lake_snapshot", "-", "--lake-root", lake,
                     "--out", f"{tmp_dir}/audit"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/audit").count() > 0
