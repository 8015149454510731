"""Approximate percentiles hold to their rank tolerance, checked by brute force:
each reported value must be one of the group's values whose rank (from 1,
ascending) lies within 1% of n of p * n."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from aerolake.functions.time import minutes_between
from aerolake.plans import flights


def _within_rank(values, p, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    slack = max(1, math.ceil(tol * n))
    target = p * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_delay_percentiles_approx_ranks(spark, sf01):
    vuelo = spark.read.parquet(f"{sf01}/vuelo.parquet")
    out = flights.delay_percentiles_approx(vuelo).collect()
    delays = defaultdict(list)
    for r in (vuelo.where("hora_real IS NOT NULL")
              .select("ruc_aerolinea", minutes_between("hora_programada", "hora_real")
                      .alias("d")).collect()):
        delays[r.ruc_aerolinea].append(r.d)
    assert {r.ruc_aerolinea for r in out} == set(delays)
    for r in out:
        assert r.vuelos == len(delays[r.ruc_aerolinea])
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(delays[r.ruc_aerolinea], p, got), (r.ruc_aerolinea, p, got)


def test_lake_dialect_percentiles_ranks(spark, sf01):
    vuelo = spark.read.parquet(f"{sf01}/vuelo.parquet")
    out = flights.delay_distribution(vuelo, None, airline_level=False, sample=True,
                                     approximate=True, whole=True, limit=None,
                                     order="categoria").collect()
    base = (vuelo.where("tipo = 'Internacional' AND hora_real IS NOT NULL AND "
                        "estado IN ('Retrasado', 'Despegado', 'Aterrizado')")
            .select(minutes_between("hora_programada", "hora_real", whole=True)
                    .cast("double").alias("d"),
                    F.floor(F.hour("hora_programada") / 6).alias("part")))
    rows = base.collect()
    groups = defaultdict(list)
    names = ["Madrugada (0-6)", "Manana (6-12)", "Tarde (12-18)", "Noche (18-24)"]
    for r in rows:
        groups[("GLOBAL", "Todo el periodo")].append(r.d)
        groups[("POR FRANJA", names[r.part])].append(r.d)
    assert [(r.grupo, r.categoria) for r in out] == sorted(groups)
    for r in out:
        vals = groups[(r.grupo, r.categoria)]
        assert r.vuelos == len(vals)
        mean = sum(vals) / len(vals)
        sd = math.sqrt(sum((v - mean) ** 2 for v in vals) / (len(vals) - 1))
        assert abs(r.retraso_promedio_min - round(mean, 2)) < 0.011
        assert abs(r.desv_estandar_min - round(sd, 2)) < 0.011
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(vals, p, got), (r.grupo, r.categoria, p, got)


def test_view_p90_rank(spark, sf01):
    vuelo = spark.read.parquet(f"{sf01}/vuelo.parquet")
    out = flights.peak_hour_delays(vuelo, whole=True, approximate=True).collect()
    exact = flights.peak_hour_delays(vuelo, whole=True).collect()
    for a, e in zip(out, exact):
        assert (a.franja, a.tipo, a.vuelos, a.vuelos_retrasados) == (
            e.franja, e.tipo, e.vuelos, e.vuelos_retrasados)
        assert a.retraso_promedio_min == e.retraso_promedio_min
        assert abs(a.retraso_p90_min - e.retraso_p90_min) <= 2.0
