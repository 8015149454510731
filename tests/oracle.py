"""DuckDB checks: run a statement over the Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_TABLES = ("aerolinea", "categoria_migratoria", "aeronave", "vuelo", "persona",
                 "pasajero", "ticket", "checkin", "equipaje", "recursos", "incidencias",
                 "asignaciones")


def duck(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(source_dir: str, sql: str):
    con = duck(source_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def close(a, b, tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol
    return a == b


def _sort_key(cols):
    def key(row):
        picked = row if cols is None else [row[i] for i in cols]
        return tuple((x is None, str(x)) for x in picked)
    return key


def assert_same_rows(spark_rows, duck_rows_, ordered=False, key=None, tol=0.0100001):
    """Same rows, numbers within ``tol``; unordered unless ``ordered``.

    ``key`` lists the column positions that identify a row, used to pair rows
    before comparing them.
    """
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows_]
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_sort_key(key)), sorted(right, key=_sort_key(key))
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert close(x, y, tol), (a, b)
