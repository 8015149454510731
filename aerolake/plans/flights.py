"""Flight reports: classification, peak-hour delays, delay distribution,
approximate delay percentiles and delays by route.

All of them read ``vuelo`` once. Aggregations run as partial (map-side) plus
final hash aggregates keyed by a handful of labels, so the shuffle carries one
small partial state per group and partition, whatever the size of the table.
Exact percentiles hold a value-to-count map per group; delays have whole-second
resolution over a bounded range, so the map is bounded by the number of distinct
delays (about 10^5), not by the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.functions.labels import day_part, is_delayed, peak_band
from aerolake.functions.numeric import mean_minutes, percent_of, percentile_minutes
from aerolake.functions.time import minutes_between, utc_hour
from aerolake.operators.stats import distribution_by, percentiles
from aerolake.sources.tables import read_table

DEPARTED_STATES = ("Retrasado", "Despegado", "Aterrizado")
CANCELLED = "Cancelado"


def not_cancelled(state_col: str = "estado"):
    """True unless the state is exactly 'Cancelado' (null-safe)."""
    return ~F.col(state_col).eqNullSafe(F.lit(CANCELLED))


def classify_flights(vuelo: DataFrame, threshold: int = 15) -> DataFrame:
    """Every flight with hour, part of day, peak band, delays and delayed flag."""
    hp, hr = F.col("hora_programada"), F.col("hora_real")
    return vuelo.select(
        "id",
        utc_hour(hp).alias("hora"),
        day_part(hp).alias("franja_horaria"),
        peak_band(hp).alias("franja"),
        minutes_between(hp, hr).alias("retraso_min"),
        minutes_between(hp, hr, whole=True).cast("long").alias("retraso_min_entero"),
        is_delayed("estado", hp, hr, threshold).alias("es_retrasado"),
    )


def peak_hour_delays(vuelo: DataFrame, threshold: int = 15, whole: bool = False,
                     approximate: bool = False, ordered: bool = True) -> DataFrame:
    """Delayed share, mean delay and p90 per (peak band, flight type).

    Cancelled flights are left out; flights yet to leave count as on time.
    ``whole`` and ``approximate`` select the lake dialect: whole-minute delays and
    a sketch-based p90.
    """
    hp, hr = F.col("hora_programada"), F.col("hora_real")
    flights = vuelo.where(not_cancelled()).select(
        peak_band(hp).alias("franja"), "tipo",
        minutes_between(hp, hr, whole=whole).cast("double").alias("retraso"),
        is_delayed("estado", hp, hr, threshold, whole=whole).alias("retrasado"))
    if approximate:
        mean, p90 = F.round(F.avg("retraso"), 2), F.round(percentiles("retraso", [0.9], True)[0], 2)
    else:
        mean, p90 = mean_minutes("retraso"), percentile_minutes("retraso", 0.9)
    out = (flights.groupBy("franja", "tipo")
           .agg(F.count(F.lit(1)).alias("vuelos"),
                F.sum("retrasado").cast("long").alias("vuelos_retrasados"),
                mean.alias("retraso_promedio_min"), p90.alias("retraso_p90_min"))
           .select("franja", "tipo", "vuelos", "vuelos_retrasados",
                   percent_of("vuelos_retrasados", "vuelos").alias("pct_retrasados"),
                   "retraso_promedio_min", "retraso_p90_min"))
    return out.orderBy("franja", "tipo") if ordered else out


def delay_distribution(vuelo: DataFrame, aerolinea: DataFrame | None,
                       tipo: str = "Internacional", min_flights: int = 30,
                       airline_level: bool = True, sample: bool = False,
                       approximate: bool = False, whole: bool = False,
                       limit: int | None = 100, order: str = "mean") -> DataFrame:
    """Delay statistics of departed flights of one type at three levels.

    Levels: ``GLOBAL`` (always one row), ``POR FRANJA`` by part of day, and
    ``POR AEROLINEA`` by airline name for airlines with at least ``min_flights``.
    The defaults give the relational dialect; ``sample``, ``approximate``,
    ``whole``, ``airline_level=False``, ``limit=None`` and ``order='categoria'``
    give the lake dialect.
    """
    hp, hr = F.col("hora_programada"), F.col("hora_real")
    flights = (vuelo
               .where((F.col("tipo") == F.lit(tipo)) & F.col("estado").isin(*DEPARTED_STATES)
                      & hr.isNotNull())
               .select(minutes_between(hp, hr, whole=whole).cast("double").alias("retraso"),
                       day_part(hp).alias("franja"), "ruc_aerolinea"))
    levels = [("GLOBAL", None, "Todo el periodo"), ("POR FRANJA", "franja", None)]
    if airline_level:
        # A repeated catalog row must not repeat flights: the join feeds every
        # level, not only the airline one.
        airlines = aerolinea.groupBy(F.col("ruc").alias("ruc_aerolinea")).agg(
            F.min("nombre").alias("aerolinea"))
        flights = flights.join(airlines, "ruc_aerolinea", "left")
        levels.append(("POR AEROLINEA", "aerolinea", None))
    out = distribution_by(flights, "retraso", levels, min_count={"POR AEROLINEA": min_flights},
                          sample=sample, approximate=approximate)
    if order == "mean":
        out = out.orderBy("grupo", F.col("retraso_promedio_min").desc_nulls_last(), "categoria")
    elif order == "categoria":
        out = out.orderBy("grupo", "categoria")
    return out.limit(limit) if limit is not None else out


def delay_percentiles_approx(vuelo: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based p50, p90 and p99 of the delay per airline value.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    them map-side, so skewed airlines cost no more than others. Relative rank
    error is ``1 / accuracy``.
    """
    hp, hr = F.col("hora_programada"), F.col("hora_real")
    return (vuelo.where(hr.isNotNull())
            .select("ruc_aerolinea", minutes_between(hp, hr).alias("retraso"))
            .groupBy("ruc_aerolinea")
            .agg(F.count(F.lit(1)).alias("vuelos"),
                 F.percentile_approx("retraso", [0.5, 0.9, 0.99], accuracy).alias("_p"))
            .select("ruc_aerolinea", "vuelos", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99")))


def classify_flights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify_flights(read_table(spark, source_dir, "vuelo"))


def peak_hour_delays_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return peak_hour_delays(read_table(spark, source_dir, "vuelo"))


def delay_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_distribution(read_table(spark, source_dir, "vuelo"),
                              read_table(spark, source_dir, "aerolinea"))


def delay_percentiles_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_percentiles_approx(read_table(spark, source_dir, "vuelo"))


# DuckDB statements of the same reports over the source tables, used as
# independent checks of the DataFrame plans.
_DELAY_MIN = ("(epoch_us(hora_real) - epoch_us(hora_programada)) / 60000000.0")
_UTC_HOUR = "hour(hora_programada AT TIME ZONE 'UTC')"

CLASSIFY_FLIGHTS_SQL = f"""
SELECT id,
       {_UTC_HOUR}::INTEGER AS hora,
       CASE {_UTC_HOUR} // 6 WHEN 0 THEN 'Madrugada (0-6)' WHEN 1 THEN 'Manana (6-12)'
            WHEN 2 THEN 'Tarde (12-18)' ELSE 'Noche (18-24)' END AS franja_horaria,
       CASE WHEN {_UTC_HOUR} BETWEEN 6 AND 8 THEN 'HORA PUNTA (06-09h)'
            WHEN {_UTC_HOUR} BETWEEN 18 AND 20 THEN 'HORA PUNTA (18-21h)'
            ELSE 'NO PUNTA' END AS franja,
       {_DELAY_MIN} AS retraso_min,
       trunc((epoch_us(hora_real) - epoch_us(hora_programada)) / 60000000.0)::BIGINT
           AS retraso_min_entero,
       CASE WHEN estado = 'Retrasado' OR {_DELAY_MIN} > 15 THEN 1 ELSE 0 END AS es_retrasado
FROM vuelo
"""

PEAK_HOUR_DELAYS_SQL = f"""
WITH f AS (
  SELECT CASE WHEN {_UTC_HOUR} BETWEEN 6 AND 8 THEN 'HORA PUNTA (06-09h)'
              WHEN {_UTC_HOUR} BETWEEN 18 AND 20 THEN 'HORA PUNTA (18-21h)'
              ELSE 'NO PUNTA' END AS franja,
         tipo, {_DELAY_MIN} AS retraso,
         CASE WHEN estado = 'Retrasado' OR {_DELAY_MIN} > 15 THEN 1 ELSE 0 END AS retrasado
  FROM vuelo WHERE estado IS DISTINCT FROM 'Cancelado')
SELECT franja, tipo, count(*)::BIGINT AS vuelos, sum(retrasado)::BIGINT AS vuelos_retrasados,
       floor((20000 * sum(retrasado) + count(*)) / (2 * count(*)))::DOUBLE / 100
           AS pct_retrasados,
       round(avg(retraso), 2) AS retraso_promedio_min,
       round(quantile_cont(retraso, 0.9), 2) AS retraso_p90_min
FROM f GROUP BY franja, tipo ORDER BY franja, tipo
"""

DELAY_DISTRIBUTION_SQL = f"""
WITH f AS (
  SELECT {_DELAY_MIN} AS retraso,
         CASE {_UTC_HOUR} // 6 WHEN 0 THEN 'Madrugada (0-6)' WHEN 1 THEN 'Manana (6-12)'
              WHEN 2 THEN 'Tarde (12-18)' ELSE 'Noche (18-24)' END AS franja,
         ruc_aerolinea
  FROM vuelo
  WHERE tipo = 'Internacional' AND estado IN ('Retrasado', 'Despegado', 'Aterrizado')
    AND hora_real IS NOT NULL),
levels AS (
  SELECT 'GLOBAL' AS grupo, 'Todo el periodo' AS categoria, count(*)::BIGINT AS vuelos,
         round(avg(retraso), 2) AS m, round(stddev_pop(retraso), 2) AS s,
         round(quantile_cont(retraso, 0.5), 2) AS p50,
         round(quantile_cont(retraso, 0.9), 2) AS p90,
         round(quantile_cont(retraso, 0.99), 2) AS p99
  FROM f
  UNION ALL
  SELECT 'POR FRANJA', franja, count(*)::BIGINT, round(avg(retraso), 2),
         round(stddev_pop(retraso), 2), round(quantile_cont(retraso, 0.5), 2),
         round(quantile_cont(retraso, 0.9), 2), round(quantile_cont(retraso, 0.99), 2)
  FROM f GROUP BY franja
  UNION ALL
  SELECT 'POR AEROLINEA', a.nombre, count(*)::BIGINT, round(avg(retraso), 2),
         round(stddev_pop(retraso), 2), round(quantile_cont(retraso, 0.5), 2),
         round(quantile_cont(retraso, 0.9), 2), round(quantile_cont(retraso, 0.99), 2)
  FROM f JOIN aerolinea a ON a.ruc = f.ruc_aerolinea
  GROUP BY a.nombre HAVING count(*) >= 30)
SELECT grupo, categoria, vuelos, m AS retraso_promedio_min, s AS desv_estandar_min,
       p50, p90, p99
FROM levels ORDER BY grupo, retraso_promedio_min DESC NULLS LAST, categoria LIMIT 100
"""


def delay_by_route(vuelo: DataFrame, min_flights: int = 1) -> DataFrame:
    """Delay statistics per route (origin, destination) and flight type.

    Counts every flight that is not cancelled; mean and p90 cover flights with an
    actual time; a flight is delayed as in the peak-hour report. Routes with
    fewer than ``min_flights`` flights are left out. Ordered by delayed share,
    then route.
    """
    hp, hr = F.col("hora_programada"), F.col("hora_real")
    f = vuelo.where(not_cancelled()).select(
        "origen", "destino", "tipo", minutes_between(hp, hr).alias("retraso"),
        is_delayed("estado", hp, hr).alias("retrasado"))
    out = (f.groupBy("origen", "destino", "tipo")
           .agg(F.count(F.lit(1)).alias("vuelos"),
                F.sum("retrasado").cast("long").alias("vuelos_retrasados"),
                mean_minutes("retraso").alias("retraso_promedio_min"),
                percentile_minutes("retraso", 0.9).alias("retraso_p90_min"))
           .where(F.col("vuelos") >= min_flights)
           .select("origen", "destino", "tipo", "vuelos", "vuelos_retrasados",
                   percent_of("vuelos_retrasados", "vuelos").alias("pct_retrasados"),
                   "retraso_promedio_min", "retraso_p90_min"))
    return out.orderBy(F.col("pct_retrasados").desc(), "origen", "destino", "tipo")


def delay_by_route_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_by_route(read_table(spark, source_dir, "vuelo"))


DELAY_BY_ROUTE_SQL = f"""
WITH f AS (
  SELECT origen, destino, tipo, {_DELAY_MIN} AS retraso,
         CASE WHEN estado = 'Retrasado' OR {_DELAY_MIN} > 15 THEN 1 ELSE 0 END AS retrasado
  FROM vuelo WHERE estado IS DISTINCT FROM 'Cancelado')
SELECT origen, destino, tipo, count(*)::BIGINT AS vuelos,
       sum(retrasado)::BIGINT AS vuelos_retrasados,
       floor((20000 * sum(retrasado) + count(*)) / (2 * count(*)))::DOUBLE / 100
           AS pct_retrasados,
       round(avg(retraso), 2) AS retraso_promedio_min,
       round(quantile_cont(retraso, 0.9), 2) AS retraso_p90_min
FROM f GROUP BY origen, destino, tipo
ORDER BY pct_retrasados DESC, origen, destino, tipo
"""
