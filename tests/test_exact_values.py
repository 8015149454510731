"""Values that must come out exactly: rounding at ties, instants in any session zone, fractions of a second."""

from __future__ import annotations

import datetime as dt

import pytest

from aerolake import schemas
from aerolake.operators.reshape import blank_to_null
from aerolake.plans import flights, ingest
from aerolake.sources.csv import read_csv_inferred

UTC = dt.timezone.utc


def _flight(i, planned, actual=None, state="Despegado", kind="Nacional", airline="10"):
    return (i, "S1", planned, actual, state, kind, "LIM", "CUZ", "PX-1", airline)


def test_snapshot_keeps_fractions_of_a_second(spark, tmp_dir):
    rows = [_flight(1, dt.datetime(2026, 8, 1, 10, 5, tzinfo=UTC), dt.datetime(2026, 8, 1, 10, 5, 0, 500_000, tzinfo=UTC)),
            _flight(2, dt.datetime(2026, 8, 1, 10, 5, tzinfo=UTC), dt.datetime(2026, 8, 1, 10, 5, 9, 1, tzinfo=UTC))]
    table = spark.createDataFrame(rows, schemas.VUELO.struct())
    back = ingest.write_csv_snapshot(spark, table, tmp_dir, "ms2", "vuelo", "2026-08-01")
    assert back.exceptAll(table).isEmpty() and table.exceptAll(back).isEmpty()


def test_skipped_empty_snapshot_comes_back_empty(spark, tmp_dir):
    table = spark.createDataFrame([], schemas.VUELO.struct())
    back = ingest.write_csv_snapshot(spark, table, tmp_dir, "ms2", "vuelo", "2026-08-01", "skip")
    assert back.schema == table.schema and back.isEmpty()


def test_inference_knows_three_types(spark, tmp_dir):
    rows = [("1", "123456789012345678", "1234567890123456789", "2026-08-01T10:00:00Z", "2026-08-01 10:00:00", None, "1.5"),
            (None, "-7", "1", "2026-08-01 10:00:00+00:00", "2026-08-01 10:00:00", None, "2")]
    names = ["id", "long", "too_long", "time", "no_zone", "empty", "decimal"]
    spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)).write.option("header", True).csv(f"{tmp_dir}/t")
    found = read_csv_inferred(spark, f"{tmp_dir}/t")
    assert dict(found.dtypes) == dict(zip(names, ["bigint", "bigint", "string", "timestamp", "string", "string", "string"], strict=True))
    assert {r["time"] for r in found.collect()} == {dt.datetime(2026, 8, 1, 10)}
    assert {r["decimal"] for r in found.collect()} == {"1.5", "2"}


def test_second_name_of_an_airline_does_not_repeat_its_flights(spark):
    planned = dt.datetime(2026, 8, 1, tzinfo=UTC)
    table = spark.createDataFrame([_flight(i, planned, planned, kind="Internacional") for i in range(40)], schemas.VUELO.struct())
    airlines = spark.createDataFrame([("10", "Sur", "x"), ("10", "Norte", "x")], schemas.AEROLINEA.struct())
    got = {(r["grupo"], r["categoria"]): r["vuelos"] for r in flights.delay_distribution(table, airlines).collect()}
    assert got[("GLOBAL", "Todo el periodo")] == 40 and got[("POR AEROLINEA", "Norte")] == 40


def test_blank_text_becomes_null(spark):
    rows = spark.createDataFrame([("", ""), (" ", "x"), (None, None)], "a string, b string")
    assert sorted(map(tuple, blank_to_null(rows, ["a"]).collect()), key=str) == [(" ", "x"), (None, ""), (None, None)]
