"""Hand-made edge cases for each report rule, with expected values worked out
by hand. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from aerolake import schemas
from aerolake.operators import quality
from aerolake.plans import flights

UTC = dt.timezone.utc
VUELO_DDL = ("id long, num_vuelo string, hora_programada timestamp, hora_real timestamp, "
             "estado string, tipo string, origen string, destino string, "
             "placa_aeronave string, ruc_aerolinea string")


def ts(h, m=0, s=0, day=15):
    return dt.datetime(2026, 8, day, h, m, s, tzinfo=UTC)


def flight(i, hp, hr, estado, tipo="Nacional", ruc="A"):
    return (i, f"XX{i:04d}", hp, hr, estado, tipo, "LIM", "CUZ", "PX-1", ruc)


def test_peak_hour_bands_thresholds_and_states(spark):
    rows = [
        flight(1, ts(5), ts(5, 15), "Aterrizado"),
        flight(2, ts(6), ts(6, 15, 30), "Aterrizado"),
        flight(3, ts(8), ts(8, 16), "Aterrizado"),
        flight(4, ts(9), None, "Retrasado"),
        flight(5, ts(17), None, "Programado"),
        flight(6, ts(18), ts(17, 50), "Despegado"),
        flight(7, ts(20), ts(20, 30), "Despegado"),
        flight(8, ts(21), None, "Cancelado"),
        flight(9, ts(21), None, "cancelado"),
    ]
    vuelo = spark.createDataFrame(rows, VUELO_DDL)
    got = {r.franja: r for r in flights.peak_hour_delays(vuelo).collect()}
    am, pm, off = got["HORA PUNTA (06-09h)"], got["HORA PUNTA (18-21h)"], got["NO PUNTA"]
    assert (am.vuelos, am.vuelos_retrasados, am.pct_retrasados) == (2, 2, 100.0)
    assert am.retraso_promedio_min == 15.75 and am.retraso_p90_min == 15.95
    assert (pm.vuelos, pm.vuelos_retrasados, pm.pct_retrasados) == (2, 1, 50.0)
    assert pm.retraso_promedio_min == 10.0 and pm.retraso_p90_min == 26.0
    assert (off.vuelos, off.vuelos_retrasados, off.pct_retrasados) == (4, 1, 25.0)
    assert off.retraso_promedio_min == 15.0 and off.retraso_p90_min == 15.0
    whole = {r.franja: r for r in flights.peak_hour_delays(vuelo, whole=True).collect()}
    assert whole["HORA PUNTA (06-09h)"].vuelos_retrasados == 1
    assert whole["HORA PUNTA (06-09h)"].retraso_promedio_min == 15.5


def test_classify_flags_never_null(spark):
    vuelo = spark.createDataFrame([flight(1, ts(23, 55), None, "Programado"),
                                   flight(2, ts(0, 5), ts(0, 4, 30), "Despegado")], VUELO_DDL)
    got = {r.id: r for r in flights.classify_flights(vuelo).collect()}
    assert got[1].es_retrasado == 0 and got[1].retraso_min is None
    assert got[1].franja_horaria == "Noche (18-24)" and got[1].hora == 23
    assert got[2].retraso_min == -0.5 and got[2].retraso_min_entero == 0
    assert got[2].franja_horaria == "Madrugada (0-6)"


def _distribution_input(spark):
    hours = [5, 6, 11, 12, 17, 18]
    rows = [flight(i, ts(hours[i % 6]), ts(hours[i % 6], i), "Aterrizado", "Internacional", "A")
            for i in range(30)]
    rows += [flight(100 + i, ts(0, 10), ts(0, 9), "Despegado", "Internacional", "B")
             for i in range(29)]
    rows += [flight(200 + i, ts(0, 0), ts(1, 40), "Retrasado", "Internacional", "Z")
             for i in range(2)]
    rows += [flight(300, ts(3), ts(4), "Aterrizado", "Nacional", "A"),
             flight(301, ts(3), None, "Retrasado", "Internacional", "A"),
             flight(302, ts(3), ts(4), "Programado", "Internacional", "A")]
    aerolinea = spark.createDataFrame([("A", "Aerolinea A", "Ninguna"),
                                       ("B", "Aerolinea B", "Ninguna")],
                                      "ruc string, nombre string, alianza string")
    return spark.createDataFrame(rows, VUELO_DDL), aerolinea


def test_delay_distribution_levels_and_minimum(spark):
    vuelo, aerolinea = _distribution_input(spark)
    got = {(r.grupo, r.categoria): r for r in
           flights.delay_distribution(vuelo, aerolinea).collect()}
    g = got[("GLOBAL", "Todo el periodo")]
    assert g.vuelos == 61 and g.retraso_promedio_min == 9.93
    a = got[("POR AEROLINEA", "Aerolinea A")]
    assert (a.vuelos, a.retraso_promedio_min, a.desv_estandar_min) == (30, 14.5, 8.66)
    assert (a.p50, a.p90, a.p99) == (14.5, 26.1, 28.71)
    assert ("POR AEROLINEA", "Aerolinea B") not in got
    franjas = {k[1]: r.vuelos for k, r in got.items() if k[0] == "POR FRANJA"}
    assert franjas == {"Madrugada (0-6)": 36, "Manana (6-12)": 10, "Tarde (12-18)": 10,
                       "Noche (18-24)": 5}
    order = [(r.grupo, r.categoria) for r in flights.delay_distribution(vuelo, aerolinea)
             .collect()]
    assert order[0] == ("GLOBAL", "Todo el periodo") and order[-1][0] == "POR FRANJA"


def test_repeated_airline_row_does_not_repeat_flights(spark):
    vuelo, aerolinea = _distribution_input(spark)
    doubled = aerolinea.unionByName(aerolinea)
    got = {(r.grupo, r.categoria): r.vuelos for r in
           flights.delay_distribution(vuelo, doubled).collect()}
    assert got[("GLOBAL", "Todo el periodo")] == 61
    assert got[("POR AEROLINEA", "Aerolinea A")] == 30


def test_delay_distribution_empty_input_keeps_global_row(spark):
    vuelo, aerolinea = _distribution_input(spark)
    out = flights.delay_distribution(vuelo.where("false"), aerolinea).collect()
    assert len(out) == 1
    assert (out[0].grupo, out[0].vuelos, out[0].retraso_promedio_min) == ("GLOBAL", 0, None)
    lake = flights.delay_distribution(vuelo.where("false"), None, airline_level=False,
                                      sample=True, approximate=True, whole=True, limit=None,
                                      order="categoria").collect()
    assert [(r.grupo, r.vuelos) for r in lake] == [("GLOBAL", 0)]


def _incident_docs(spark, rows):
    return spark.createDataFrame(rows, schemas.with_store_id(schemas.INCIDENCIAS_DOC))


def test_audits_find_planted_violations(spark):
    links = spark.createDataFrame([(1, 5), (1, 5), (2, None), (None, None), (None, None)],
                                  "id_incidencia long, id_recurso long")
    dups = {(r.tabla, r.clave): r.veces for r in
            quality.duplicate_keys({"l": links}, {"l": ("id_incidencia", "id_recurso")}).collect()}
    assert dups == {("l", "1|5"): 2, ("l", "|"): 2}
    cat = spark.createDataFrame([(1, "N" * 31, Decimal("123456789.99")), (2, "", None)],
                                "id long, nombre string, tarifa decimal(12,2)")
    nulls = {(r.columna, r.nulos) for r in quality.null_violations(
        {"c": cat}, {"c": ["id", "nombre", "tarifa"]}).collect()}
    assert nulls == {("nombre", 1), ("tarifa", 1)}
    types = {(r.columna, r.regla, r.violaciones) for r in quality.type_violations(
        {"c": cat}, {"c": schemas.CATEGORIA_MIGRATORIA}).collect()}
    assert types == {("nombre", "longitud", 1), ("tarifa", "decimal", 1)}
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "ref long")
    orphans = quality.orphan_references({"p": parent, "c": child}, [("c", "ref", "p", "id")])
    assert [tuple(r) for r in orphans.collect()] == [("c", "ref", "p", 2)]
    clean = quality.orphan_references({"p": parent, "c": parent.withColumnRenamed("id", "ref")},
                                      [("c", "ref", "p", "id")])
    assert clean.first().huerfanos == 0
