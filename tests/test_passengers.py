"""Plane changes, terminal occupancy and the pseudonymous copy of the passenger data."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from aerolake import schemas
from aerolake.plans import passengers, pseudonyms
from tests.oracle import assert_same_rows, duck_rows

START = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
CASES = [(passengers.missed_connections_job, passengers.MISSED_CONNECTIONS_SQL),
         (passengers.terminal_occupancy_job, passengers.TERMINAL_OCCUPANCY_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf01, job, sql):
    df = job(spark, sf01)
    names, expected = duck_rows(sf01, sql)
    assert df.columns == names
    assert len(expected) > 0
    assert_same_rows(df.collect(), expected, tol=1e-9)


@pytest.mark.parametrize("job", [c[0] for c in CASES], ids=lambda j: j.__name__)
def test_runs_on_nulls_and_repeats(spark, odd_dir, job):
    rows = job(spark, odd_dir).collect()
    assert len(rows) == len(set(rows))


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def flights(spark, rows):
    """Flights from (id, scheduled minute, delay in minutes or None, origin, destination, state)."""
    return spark.createDataFrame(
        [(i, "X", at(m), None if late is None else at(m + late), state, "Nacional", a, b, "P", "10")
         for i, m, late, a, b, state in rows], schemas.VUELO.struct())


def tickets(spark, rows):
    """Tickets from (id, flight, person, state)."""
    return spark.createDataFrame(rows, "id_ticket long, id_vuelo long, id_persona long, estado_boarding string")


def test_missed_connections(spark):
    vuelo = flights(spark, [
        (1, 0, 90, "CUZ", "LIM", "Despegado"), (2, 60, None, "LIM", "AQP", "Programado"),  # left half an hour before
        (3, 1500, 0, "LIM", "CUZ", "Despegado"),
        (4, 60, None, "LIM", "TRU", "Cancelado"),
        (5, 1440, 0, "LIM", "TRU", "Despegado"), (6, 1441, 0, "LIM", "TRU", "Despegado"),
        (7, 0, 60, "TRU", "LIM", "Despegado"), (8, 0, None, "LIM", "TRU", "Programado")])
    booked = tickets(spark, [
        (1, 1, 1, "Embarcado"), (2, 1, 1, "Emitido"), (3, 2, 1, "Emitido"), (4, 3, 1, "Emitido"),
        (5, 1, 2, "Emitido"), (6, 4, 2, "Emitido"), (7, 5, 2, "cancelado"),  # exactly 24 hours, over midnight
        (8, 1, 3, "Emitido"), (9, 6, 3, "Emitido"),  # a minute too long
        (10, 7, 4, "Emitido"), (11, 8, 4, "Emitido"),  # scheduled at the same time
        (12, 7, 5, "Emitido"), (13, 2, 5, "Emitido"),  # leaves as the first arrives
        (14, 1, 6, "Emitido"), (15, 2, 6, "Cancelado"), (16, 99, 6, "Emitido")])
    got = sorted(map(tuple, passengers.missed_connections(booked, vuelo).collect()))
    assert got == [(1, 1, 2, 60.0, -30.0, True), (2, 1, 5, 1440.0, 1350.0, False), (5, 7, 2, 60.0, 0.0, True)]
    assert passengers.missed_connections(booked, vuelo.limit(0)).count() == 0


def test_terminal_occupancy(spark):
    vuelo = flights(spark, [(1, 60, None, "LIM", "CUZ", "Cancelado"), (2, 60, 30, "LIM", "AQP", "Despegado"),
                            (3, 60, 0, "CUZ", "LIM", "Despegado")])
    booked = tickets(spark, [(i, f, 1, "Emitido") for i, f in enumerate([1, 2, 2, 2, 3, 99])])
    entries = [(0, 14.5), (1, 15), (2, 60), (3, 90), (4, 20), (5, 20)]  # the fourth comes as its flight leaves
    checkin = spark.createDataFrame([(i, at(m), "C01", False) for i, m in entries], schemas.CHECKIN.struct())
    got = passengers.terminal_occupancy(checkin, booked, vuelo).orderBy("inicio").selectExpr(
        "unix_seconds(inicio) AS t", "entran", "salen", "maximo", "al_final").collect()
    assert [((r.t - START.timestamp()) // 60, *r[1:]) for r in got] == [
        (0, 1, 0, 1, 1), (15, 1, 0, 2, 2),
        (60, 1, 1, 2, 2),  # one enters at the moment at which another leaves
        (90, 0, 2, 0, 0)]


def test_pseudonyms_depend_on_the_key_alone(spark):
    people = spark.createDataFrame([(1, "A"), (1, "1"), (None, None)], "id_persona long, numero_documento string")
    first, again, other = (
        [tuple(r) for r in pseudonyms.pseudonymous(people, key).collect()] for key in ("a", "a", "b" * 100))
    assert first == again and first[0][0] == first[1][0] != first[1][1] and first[2] == (None, None)
    assert not {v for r in first[:2] for v in r} & {v for r in other for v in r}
    with pytest.raises(ValueError):
        pseudonyms.publish_pseudonymous_lake({"ticket": people}, "unused", "")
