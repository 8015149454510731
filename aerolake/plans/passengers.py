"""Passengers on their way through the airport: plane changes, and how many wait in the terminal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolake.plans.flights import not_cancelled
from aerolake.sources.tables import read_table

MINUTE = 60_000_000
QUARTER = 15 * MINUTE


def home_airport(vuelo: DataFrame) -> Column:
    """The code found most often in ``origen`` and ``destino`` together, as a subquery; of equals, the first by name."""
    codes = vuelo.select(F.explode(F.array("origen", "destino")).alias("code")).where("code IS NOT NULL")
    found = codes.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    return found.agg(F.min_by("code", F.struct(-F.col("n"), "code"))).scalar()


def missed_connections(ticket: DataFrame, vuelo: DataFrame, hours: int = 24) -> DataFrame:
    """Plane changes at the home airport, with the planned and actual minutes for them.

    A connection is a flight to the airport directly followed, among the person's flights by scheduled time and id, by
    one from it, scheduled later by at most ``hours``. It is missed if the second flight left no later than the first
    arrived. Cancelled tickets and flights do not count, nor do flights without a scheduled time; two tickets for one
    flight count once.

    Flights are put in order per person and day, so a frequent traveller does not fill a task; a day's last flight is
    followed by the first of the person's next day, from a summary with one row per person and day.
    """
    home, planned = home_airport(vuelo), F.unix_micros("hora_programada")
    flights = vuelo.where(not_cancelled() & F.col("hora_programada").isNotNull()).groupBy(F.col("id").alias("id_vuelo")).agg(
        F.min(F.struct(
            planned.alias("planned"), F.coalesce(F.unix_micros("hora_real"), planned).alias("actual"),
            (F.col("destino") == home).alias("arrives"), (F.col("origen") == home).alias("leaves"))).alias("flight"))
    booked = ticket.where(~F.col("estado_boarding").eqNullSafe("Cancelado") & F.col("id_persona").isNotNull())
    taken = booked.select("id_persona", "id_vuelo").join(flights, "id_vuelo").distinct().select(
        "id_persona", F.floor(F.col("flight.planned") / (1440 * MINUTE)).alias("day"),
        F.struct("flight.planned", "id_vuelo", "flight.actual", "flight.arrives", "flight.leaves").alias("flight"))

    days = Window.partitionBy("id_persona").orderBy("day")
    after = taken.groupBy("id_persona", "day").agg(F.min("flight").alias("first")).select(
        "id_persona", "day", F.lead("first").over(days).alias("after"))
    following = F.lead("flight").over(Window.partitionBy("id_persona", "day").orderBy("flight"))
    apart = F.col("next.planned") - F.col("flight.planned")
    actual = (F.col("next.actual") - F.col("flight.actual")) / F.lit(float(MINUTE))
    return (
        taken.join(after, ["id_persona", "day"]).withColumn("next", F.coalesce(following, "after"))
        .where(F.col("flight.arrives") & F.col("next.leaves") & (apart > 0) & (apart <= hours * 60 * MINUTE))
        .select("id_persona", F.col("flight.id_vuelo").alias("vuelo_llegada"), F.col("next.id_vuelo").alias("vuelo_salida"),
                (apart / F.lit(float(MINUTE))).alias("margen_programado_min"), actual.alias("margen_real_min"),
                (actual <= 0).alias("perdida"))
    )


def terminal_occupancy(checkin: DataFrame, ticket: DataFrame, vuelo: DataFrame) -> DataFrame:
    """Checked-in passengers who wait in the terminal, per quarter hour in which someone enters or leaves.

    A passenger of a flight from the home airport is present from check-in until the flight leaves, at its actual or
    else its scheduled time, and gone at that moment. Check-ins at or after it do not count.

    Entries and exits are summed per instant first. The level within a quarter hour is a running total of its own
    instants; only the totals of the quarter hours, a few ten thousand a year, are put in order in one task.
    """
    leaves = F.unix_micros(F.coalesce("hora_real", "hora_programada"))
    flights = vuelo.where(F.col("origen") == home_airport(vuelo)).groupBy(F.col("id").alias("id_vuelo")).agg(F.min(leaves).alias("out"))
    tickets = ticket.groupBy("id_ticket").agg(F.min("id_vuelo").alias("id_vuelo"))
    present = (
        checkin.select("id_ticket", F.unix_micros("fecha_hora").alias("in")).join(tickets, "id_ticket")
        .join(flights, "id_vuelo").where(F.col("in") < F.col("out")))

    def moment(time: Column, enters: int, exits: int) -> Column:
        return F.struct(time.alias("time"), F.lit(enters).alias("enters"), F.lit(exits).alias("exits"))

    def quarter(time: str) -> Column:
        return F.col(time) - F.pmod(F.col(time), F.lit(QUARTER))

    # The start of a quarter hour is a moment of its own, since those from before may be the most.
    moments = F.array(moment(F.col("in"), 1, 0), moment(F.col("out"), 0, 1), moment(quarter("in"), 0, 0), moment(quarter("out"), 0, 0))
    instants = present.select(F.inline(moments)).groupBy("time").agg(F.sum("enters").alias("enters"), F.sum("exits").alias("exits"))
    change = F.col("enters") - F.col("exits")
    level = F.sum(change).over(Window.partitionBy("start").orderBy("time"))
    totals = instants.withColumn("start", quarter("time")).withColumn("level", level).groupBy("start").agg(
        F.sum("enters").alias("entran"), F.sum("exits").alias("salen"), F.max("level").alias("most"))
    final = F.sum(F.col("entran") - F.col("salen")).over(Window.orderBy("start"))
    return totals.withColumn("al_final", final).select(
        F.timestamp_micros("start").alias("inicio"), "entran", "salen",
        (F.col("al_final") - F.col("entran") + F.col("salen") + F.col("most")).alias("maximo"), "al_final")


def missed_connections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return missed_connections(*(read_table(spark, source_dir, n) for n in ("ticket", "vuelo")))


def terminal_occupancy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return terminal_occupancy(*(read_table(spark, source_dir, n) for n in ("checkin", "ticket", "vuelo")))


MISSED_CONNECTIONS_SQL = """
WITH hub AS (
  SELECT c FROM (SELECT origen AS c FROM vuelo UNION ALL SELECT destino FROM vuelo)
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 1),
f AS (
  SELECT DISTINCT t.id_persona, v.id, v.hora_programada AS h, coalesce(v.hora_real, v.hora_programada) AS r, v.origen, v.destino
  FROM ticket t JOIN vuelo v ON v.id = t.id_vuelo
  WHERE t.estado_boarding IS DISTINCT FROM 'Cancelado' AND v.estado IS DISTINCT FROM 'Cancelado'),
o AS (
  SELECT *, lead(id) OVER w AS id2, lead(h) OVER w AS h2, lead(r) OVER w AS r2, lead(origen) OVER w AS origen2
  FROM f WINDOW w AS (PARTITION BY id_persona ORDER BY h, id))
SELECT id_persona, id AS vuelo_llegada, id2 AS vuelo_salida,
       (epoch_us(h2) - epoch_us(h)) / 60000000.0 AS margen_programado_min,
       (epoch_us(r2) - epoch_us(r)) / 60000000.0 AS margen_real_min, r2 <= r AS perdida
FROM o WHERE destino = (FROM hub) AND origen2 = (FROM hub) AND h2 > h AND h2 - h <= INTERVAL 24 HOUR
"""

TERMINAL_OCCUPANCY_SQL = """
WITH hub AS (
  SELECT c FROM (SELECT origen AS c FROM vuelo UNION ALL SELECT destino FROM vuelo)
  GROUP BY c ORDER BY count(*) DESC, c LIMIT 1),
p AS (
  SELECT c.fecha_hora AS a, coalesce(v.hora_real, v.hora_programada) AS b
  FROM checkin c JOIN ticket t USING (id_ticket) JOIN vuelo v ON v.id = t.id_vuelo
  WHERE v.origen = (FROM hub) AND c.fecha_hora < coalesce(v.hora_real, v.hora_programada)),
e AS (SELECT a AS t, 1 AS i, 0 AS o FROM p UNION ALL SELECT b, 0, 1 FROM p),
s AS (SELECT t, sum(i) AS i, sum(o) AS o FROM e GROUP BY t),
l AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, t) AS q, sum(i - o) OVER (ORDER BY t) AS n FROM s),
g AS (
  SELECT q, sum(i) AS entran, sum(o) AS salen, max(n) AS most, min(t) AS first, arg_max(n, t) AS al_final FROM l GROUP BY q)
SELECT q AS inicio, entran::BIGINT AS entran, salen::BIGINT AS salen,
       greatest(most, CASE WHEN first > q THEN al_final - entran + salen ELSE 0 END)::BIGINT AS maximo, al_final::BIGINT AS al_final
FROM g
"""
