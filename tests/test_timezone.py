"""Results must not depend on the session time zone: hours and ISO text are
UTC by definition, and parsed text carries its own offset."""

from __future__ import annotations

import pytest

from aerolake import schemas
from aerolake.plans import flights, lake
from aerolake.sources.csv import read_csv_table, write_csv

JOBS = [flights.peak_hour_delays_job, flights.classify_flights_job,
        flights.delay_distribution_job, lake.format_iso_utc_job,
        lake.parse_lake_timestamps_job]


@pytest.fixture()
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_rows_in_any_session_zone(spark, sf001, other_zone, job):
    utc_rows = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    other_zone()
    assert sorted(map(tuple, job(spark, sf001).collect()), key=str) == utc_rows


def test_csv_round_trip_in_another_zone(spark, sf001, other_zone, tmp_dir):
    vuelo = spark.read.parquet(f"{sf001}/vuelo.parquet")
    other_zone()
    write_csv(vuelo, f"{tmp_dir}/vuelo.csv")
    back = read_csv_table(spark, f"{tmp_dir}/vuelo.csv", schemas.VUELO)
    assert back.exceptAll(vuelo).count() == 0 and vuelo.exceptAll(back).count() == 0
