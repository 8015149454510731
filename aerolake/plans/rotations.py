"""Flights in sequence: delays that aircraft carry on, and flights that collide at a jet bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.functions.labels import is_delayed
from aerolake.plans.flights import not_cancelled
from aerolake.sources.tables import read_table

MINUTE = 60_000_000


def delay_chains(vuelo: DataFrame, hours: int = 12) -> DataFrame:
    """Runs of two or more delayed flights of one aircraft, each at most ``hours`` after the one before.

    Flights follow one another by scheduled time, then id; cancelled ones are passed over, a punctual one ends the
    chain. Early flights and flights without an actual time add no delay. Flights without an aircraft or a scheduled
    time take no part.

    Flights are put in order per aircraft and day, so no aircraft fills a task. What a day needs to know of earlier
    ones, their last flight and number of chains, comes from a summary with one row per aircraft and day.
    """
    time = F.unix_micros("hora_programada")
    late = F.coalesce(F.greatest(F.unix_micros("hora_real") - time, F.lit(0)), F.lit(0))
    flights = vuelo.where(not_cancelled() & F.col("placa_aeronave").isNotNull() & F.col("hora_programada").isNotNull()).select(
        "placa_aeronave", "id", time.alias("time"), F.floor(time / (1440 * MINUTE)).alias("day"), late.alias("late"),
        (is_delayed("estado", "hora_programada", "hora_real") == 1).alias("delayed"))
    by_day = Window.partitionBy("placa_aeronave", "day").orderBy("time", "id")
    days = Window.partitionBy("placa_aeronave").orderBy("day")

    last = flights.groupBy("placa_aeronave", "day").agg(
        F.max(F.struct("time", "id", "delayed")).alias("last"))
    before = last.select("placa_aeronave", "day", F.lag("last").over(days).alias("before"))
    previous = F.coalesce(F.lag(F.struct("time", "id", "delayed")).over(by_day), F.col("before"))
    linked = flights.join(before, ["placa_aeronave", "day"]).withColumn("previous", previous)
    goes_on = F.col("previous.delayed") & (F.col("time") - F.col("previous.time") <= hours * 60 * MINUTE)
    starts = F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1)
    marked = linked.where("delayed").withColumn("starts", starts)

    earlier = marked.groupBy("placa_aeronave", "day").agg(F.sum("starts").alias("starts")).select(
        "placa_aeronave", "day",
        F.coalesce(F.sum("starts").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    chain = F.col("earlier") + F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    place = F.struct("time", "id")
    return (
        marked.join(earlier, ["placa_aeronave", "day"]).withColumn("chain", chain)
        .groupBy("placa_aeronave", "chain")
        .agg(F.min_by("id", place).alias("primer_vuelo"), F.max_by("id", place).alias("ultimo_vuelo"),
             F.count(F.lit(1)).alias("vuelos"), (F.sum("late") / F.lit(float(MINUTE))).alias("retraso_total_min"))
        .where("vuelos > 1").drop("chain")
    )


def bridge_conflicts(asignaciones: DataFrame, recursos: DataFrame, vuelo: DataFrame, minutes: int = 45) -> DataFrame:
    """Pairs of flights at one jet bridge that are scheduled less than ``minutes`` apart.

    Cancelled flights and resources that are not exactly of type 'manga' do not count; repeated assignments count
    once. Only flights in the same or the next stretch of ``minutes`` are compared, so a bridge with many flights
    is neither gathered in one task nor compared pair by pair. Flights without a scheduled time take no part.
    """
    bridges = recursos.where(F.col("tipo") == "manga").select(F.col("id").alias("recurso_id"))
    used = asignaciones.select("recurso_id", F.col("vuelo_id").alias("id")).distinct().join(bridges, "recurso_id", "left_semi")
    time = F.unix_micros("hora_programada")
    flights = vuelo.where(not_cancelled() & F.col("hora_programada").isNotNull()).groupBy("id").agg(F.min(time).alias("time"))
    at_bridge = used.join(flights, "id").withColumn("slot", F.floor(F.col("time") / (minutes * MINUTE)))

    left = at_bridge.select("recurso_id", F.col("id").alias("a"), F.col("time").alias("time_a"),
                            F.posexplode(F.array("slot", F.col("slot") + 1)).alias("later", "slot"))
    right = at_bridge.select("recurso_id", F.col("id").alias("b"), F.col("time").alias("time_b"), "slot")
    apart = F.abs(F.col("time_a") - F.col("time_b"))
    return (
        left.join(right, ["recurso_id", "slot"])
        .where((apart < minutes * MINUTE) & ((F.col("later") == 1) | (F.col("a") < F.col("b"))))
        .select("recurso_id", F.least("a", "b").alias("vuelo_a"), F.greatest("a", "b").alias("vuelo_b"),
                (apart / F.lit(float(MINUTE))).alias("minutos_entre"))
    )


def delay_chains_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_chains(read_table(spark, source_dir, "vuelo"))


def bridge_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bridge_conflicts(*(read_table(spark, source_dir, n) for n in ("asignaciones", "recursos", "vuelo")))


DELAY_CHAINS_SQL = """
WITH f AS (
  SELECT placa_aeronave, id, hora_programada AS h,
         greatest(coalesce(epoch_us(hora_real) - epoch_us(hora_programada), 0), 0) AS late,
         coalesce(estado = 'Retrasado', false)
           OR coalesce(epoch_us(hora_real) - epoch_us(hora_programada) > 900000000, false) AS d
  FROM vuelo
  WHERE estado IS DISTINCT FROM 'Cancelado' AND placa_aeronave IS NOT NULL AND hora_programada IS NOT NULL),
o AS (
  SELECT *, coalesce(d AND lag(d) OVER w AND h - lag(h) OVER w <= INTERVAL 12 HOUR, false) AS goes_on
  FROM f WINDOW w AS (PARTITION BY placa_aeronave ORDER BY h, id)),
c AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY placa_aeronave ORDER BY h, id) AS chain FROM o)
SELECT placa_aeronave, arg_min(id, (h, id)) AS primer_vuelo, arg_max(id, (h, id)) AS ultimo_vuelo,
       count(*)::BIGINT AS vuelos, sum(late)::DOUBLE / 60000000 AS retraso_total_min
FROM c WHERE d GROUP BY placa_aeronave, chain HAVING count(*) > 1
"""

BRIDGE_CONFLICTS_SQL = """
WITH u AS (
  SELECT DISTINCT recurso_id, v.id, v.hora_programada AS h
  FROM asignaciones a JOIN vuelo v ON v.id = a.vuelo_id
  WHERE v.estado IS DISTINCT FROM 'Cancelado' AND recurso_id IN (SELECT id FROM recursos WHERE tipo = 'manga'))
SELECT a.recurso_id, a.id AS vuelo_a, b.id AS vuelo_b, abs(epoch_us(a.h) - epoch_us(b.h)) / 60000000.0 AS minutos_entre
FROM u a JOIN u b ON a.recurso_id = b.recurso_id AND a.id < b.id AND abs(epoch_us(a.h) - epoch_us(b.h)) < 2700000000
"""
