"""Property checks of the column helpers against exact Python arithmetic, over
many generated inputs evaluated in one Spark job each."""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction
from hypothesis import strategies as st
from aerolake.functions.time import  parse_timestamp

UTC = dt.timezone.utc


def half_up(n: int, d: int, per: int, places: int = 2) -> float:
    q = Fraction(per * n, d) * 10 ** places
    return math.floor(q + Fraction(1, 2)) / 10 ** places


instants = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 1, 1),
                        timezones=st.just(UTC)).map(lambda x: x.replace(microsecond=0))


def test_parse_rejects_other_forms(spark):
    texts = ["2026-08-15T14:22:05Z", "2026-08-15 14:22:05+00:00", "2026-08-15", "", "   ",
             None, "15/08/2026 14:22:05", "2026-08-15T14:22:05", "2026-13-01T00:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.p for r in df.select(parse_timestamp("t").alias("p")).collect()]
    assert got[0] == got[1] == dt.datetime(2026, 8, 15, 14, 22, 5)
    assert all(p is None for p in got[2:])
