"""Measures that join all three systems: one wide row per flight, and the cost of each type of incident."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.operators.reshape import explode_incident_flights
from aerolake.plans.flights import CANCELLED
from aerolake.session import scratch_path
from aerolake.sources.tables import read_table, read_tables

MART_SOURCES = ("vuelo", "aeronave", "ticket", "checkin", "equipaje", "incidencias", "asignaciones")


def flight_mart(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per flight with its capacity, tickets, revenue, check-ins, bags, incidents and resources.

    Each fact is added up per flight before it is joined, so facts do not multiply one another and a flight with
    very many rows is reduced before the shuffle. What nothing refers to is 0; an unknown aircraft has no capacity.
    Tickets that are exactly 'Cancelado' bring no revenue. Repeated flight rows each get their row.
    """
    ticket = tables["ticket"]
    paid = F.when(F.col("estado_boarding").eqNullSafe(CANCELLED), None).otherwise(F.col("precio"))
    money, weight = F.lit(0).cast("decimal(20,2)"), F.lit(0).cast("decimal(16,2)")
    flight = F.col("id_vuelo").alias("id")
    facts = [
        ticket.groupBy(flight).agg(
            F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("estado_boarding") == "Embarcado").alias("embarcados"),
            F.sum(paid).cast("decimal(20,2)").alias("ingresos")),
        tables["checkin"].groupBy("id_ticket").agg(F.count(F.lit(1)).alias("n"))
        .join(ticket.select("id_ticket", "id_vuelo"), "id_ticket").groupBy(flight).agg(F.sum("n").alias("checkins")),
        tables["equipaje"].groupBy(flight).agg(
            F.count(F.lit(1)).alias("maletas"), F.sum("peso").cast("decimal(16,2)").alias("peso_kg")),
        explode_incident_flights(tables["incidencias"]).where("id_incidencia IS NOT NULL").distinct()
        .groupBy(flight).agg(F.count(F.lit(1)).alias("incidencias")),
        tables["asignaciones"].select(F.col("vuelo_id").alias("id"), "recurso_id").where("recurso_id IS NOT NULL").distinct()
        .groupBy("id").agg(F.count(F.lit(1)).alias("recursos")),
    ]
    capacity = tables["aeronave"].groupBy(F.col("placa").alias("placa_aeronave")).agg(F.max("capacidad").alias("capacidad"))
    wide = reduce(lambda rows, fact: rows.join(fact, "id", "left"), facts, tables["vuelo"].join(capacity, "placa_aeronave", "left"))
    empty = {"ingresos": money, "peso_kg": weight}
    measures = ("tickets", "embarcados", "ingresos", "checkins", "maletas", "peso_kg", "incidencias", "recursos")
    return wide.select("id", "ruc_aerolinea", "hora_programada", "estado", "capacidad",
                       *(F.coalesce(m, empty.get(m, F.lit(0).cast("long"))).alias(m) for m in measures))


def build_flight_mart(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write the flight table to ``path``, replacing the previous build, and return it as stored."""
    mart = flight_mart(tables)
    mart.write.mode("overwrite").parquet(path)
    return spark.read.schema(mart.schema).parquet(path)


def incident_impact(incidencias: DataFrame, vuelo: DataFrame, ticket: DataFrame) -> DataFrame:
    """Per type of incident: incidents, flights delayed, their total delay in minutes and the people booked on them.

    Each measure is counted at its own grain: an incident by its id, whatever its copies; a flight once per type; a
    person once per type, over the tickets that are not exactly 'Cancelado'. Early flights and flights without an
    actual time add no delay. A type that delays no known flight shows zeros.
    """
    kind = F.col("tipo_incidencia")
    incidents = incidencias.select(kind, "id").distinct().groupBy(kind).agg(F.count("id").alias("incidencias"))
    named = incidencias.select(kind, F.explode("retrasa_vuelos.vuelo_id").alias("id")).distinct()
    late = F.greatest(F.unix_micros("hora_real") - F.unix_micros("hora_programada"), F.lit(0))
    hit = named.join(vuelo.groupBy("id").agg(F.max(late).alias("late")), "id")
    flights = hit.groupBy(kind).agg(F.count(F.lit(1)).alias("vuelos"), F.sum("late").alias("late"))
    booked = ticket.where(~F.col("estado_boarding").eqNullSafe(CANCELLED)).select(F.col("id_vuelo").alias("id"), "id_persona").distinct()
    people = hit.join(booked, "id").select(kind, "id_persona").distinct().groupBy(kind).agg(F.count("id_persona").alias("pasajeros"))

    measures = ("incidencias", "vuelos", "late", "pasajeros")
    parts = [part.select(kind, *(F.col(m) if m in part.columns else F.lit(None).cast("long").alias(m) for m in measures))
             for part in (incidents, flights, people)]
    total = {m: F.coalesce(F.sum(m), F.lit(0)) for m in measures}
    return reduce(DataFrame.unionAll, parts).groupBy(kind).agg(
        total["incidencias"].alias("incidencias"), total["vuelos"].alias("vuelos"),
        (total["late"] / F.lit(60_000_000.0)).alias("retraso_total_min"), total["pasajeros"].alias("pasajeros"))


def build_flight_mart_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_flight_mart(spark, read_tables(spark, source_dir, MART_SOURCES), scratch_path(spark, "flight-mart"))


def incident_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return incident_impact(*(read_table(spark, source_dir, n) for n in ("incidencias", "vuelo", "ticket")))


FLIGHT_MART_SQL = """
WITH d AS (SELECT DISTINCT id AS i, e.vuelo_id AS v FROM (SELECT id, unnest(retrasa_vuelos) AS e FROM incidencias)),
t AS (SELECT id_vuelo AS id, count(*) AS tickets, count(*) FILTER (WHERE estado_boarding = 'Embarcado') AS embarcados,
             sum(precio) FILTER (WHERE estado_boarding IS DISTINCT FROM 'Cancelado') AS ingresos FROM ticket GROUP BY 1),
c AS (SELECT id_vuelo AS id, count(*) AS checkins FROM checkin JOIN ticket USING (id_ticket) GROUP BY 1),
b AS (SELECT id_vuelo AS id, count(*) AS maletas, sum(peso) AS peso_kg FROM equipaje GROUP BY 1),
i AS (SELECT v AS id, count(i) AS incidencias FROM d GROUP BY 1),
r AS (SELECT vuelo_id AS id, count(DISTINCT recurso_id) AS recursos FROM asignaciones GROUP BY 1)
SELECT v.id, ruc_aerolinea, hora_programada, estado, capacidad, coalesce(tickets, 0) AS tickets,
       coalesce(embarcados, 0) AS embarcados, coalesce(ingresos, 0) AS ingresos, coalesce(checkins, 0) AS checkins,
       coalesce(maletas, 0) AS maletas, coalesce(peso_kg, 0) AS peso_kg, coalesce(incidencias, 0) AS incidencias,
       coalesce(recursos, 0) AS recursos
FROM vuelo v LEFT JOIN aeronave a ON a.placa = v.placa_aeronave
LEFT JOIN t ON t.id = v.id LEFT JOIN c ON c.id = v.id LEFT JOIN b ON b.id = v.id
LEFT JOIN i ON i.id = v.id LEFT JOIN r ON r.id = v.id
"""

INCIDENT_IMPACT_SQL = """
WITH hit AS (
  SELECT DISTINCT tipo_incidencia AS tipo, v.id, greatest(coalesce(epoch_us(hora_real) - epoch_us(hora_programada), 0), 0) AS late
  FROM (SELECT tipo_incidencia, unnest(retrasa_vuelos) AS e FROM incidencias) x JOIN vuelo v ON v.id = x.e.vuelo_id),
f AS (SELECT tipo, count(*) AS vuelos, sum(late) AS late FROM hit GROUP BY 1),
p AS (SELECT tipo, count(DISTINCT id_persona) AS pasajeros FROM hit JOIN ticket t ON t.id_vuelo = hit.id
      WHERE estado_boarding IS DISTINCT FROM 'Cancelado' GROUP BY 1),
i AS (SELECT tipo_incidencia AS tipo, count(DISTINCT id) AS incidencias FROM incidencias GROUP BY 1)
SELECT i.tipo AS tipo_incidencia, incidencias, coalesce(vuelos, 0) AS vuelos,
       coalesce(late, 0)::DOUBLE / 60000000 AS retraso_total_min, coalesce(pasajeros, 0) AS pasajeros
FROM i LEFT JOIN f ON f.tipo IS NOT DISTINCT FROM i.tipo LEFT JOIN p ON p.tipo IS NOT DISTINCT FROM i.tipo
"""
