"""Loading the lake despite bad rows.

Every row that breaks no load rule is kept; the others are set aside with the rule
they broke. Rules follow the references: a row also goes if it refers to a row
that was not kept, so a flight of an unknown airline takes its tickets along, and
these their check-ins. Tables are therefore checked parents first.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.operators import quality, reshape
from aerolake.plans.audits import LABELS
from aerolake.plans.lake import DOCUMENT_SOURCES, RELATIONAL_SOURCES
from aerolake.session import scratch_path
from aerolake.sources.tables import read_table

KEPT, ASIDE = "conservada", "apartada"
BRIDGES = ("incidencia_afecta_recurso", "incidencia_retrasa_vuelo", "asignacion")
REPORT_SCHEMA = "tabla string, leidas bigint, repetidas bigint, apartadas bigint, conservadas bigint"


def load_order() -> list[schemas.Table]:
    """The audited tables, each after all tables it refers to."""
    waiting, ordered = list(schemas.AUDITED_TABLES), []
    while waiting:
        open_names = {t.name for t in waiting}
        ready = [t for t in waiting if not any(
            child == t.name and parent in open_names for child, _, parent, _ in schemas.REFERENCES)]
        ordered += ready
        waiting = [t for t in waiting if t not in ready]
    return ordered


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Normally few rows, written first: Spark then knows their size and need not shuffle the table they are joined to."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_per_key(df: DataFrame, key: list[str], newest: str | None = None) -> DataFrame:
    """One row of each key: the one with the greatest ``newest``, if given.

    Only rows of repeated keys are shuffled whole. Rows without a complete key all
    stay; they miss a required value and are set aside later.
    """
    repeated = _stored(df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").dropna(subset=key).drop("_n"),
                       "repeated-keys")
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    order = [content] if newest is None else [F.desc(newest), content]
    several = (df.join(repeated, key, "left_semi")
               .withColumn("_n", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
               .where("_n = 1").drop("_n"))
    return df.join(repeated, key, "left_anti").select(*df.columns).unionByName(several)


def _with_reason(df: DataFrame, table: schemas.Table, kept: Mapping[str, DataFrame]) -> DataFrame:
    """The rows with ``motivo``: the first broken rule as ``rule:column``, else null.

    References are checked on distinct values, so a value that many rows share is
    looked up once; only the unknown values, normally few, are joined to the rows.
    """
    breaches = [F.when(broken, F.lit(f"{rule}:{column}"))
                for column, rule, broken in quality.row_rules(df, table)]
    for child, column, parent, parent_column in schemas.REFERENCES:
        if child != table.name:
            continue
        mark = f"_huerfano_{column}"
        unknown = _stored(quality.orphan_rows(df.select(column).distinct(), column, kept[parent], parent_column), mark)
        df = df.join(unknown.withColumn(mark, F.lit(True)), column, "left")
        breaches.append(F.when(F.col(mark), F.lit(f"huerfano:{column}")))
    return df.select(*table.column_names, F.coalesce(*breaches, F.lit(None).cast("string")).alias("motivo"))


def load_clean_lake(spark: SparkSession, sources: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Check and store the fourteen lake tables built from the nine relational tables and three collections.

    Of resource or incident documents that share an id, the one with the greatest
    ``_id`` counts, with its links; equal links and assignments become one, and so
    do relational rows that share a key. Each table is written under ``out``,
    with its rows in the partitions ``resultado=conservada`` and ``resultado=apartada``,
    the latter with their ``motivo``. Returns the rows read, repeated, set aside and
    kept per table.
    """
    read = {row["tabla"]: row["filas"] for row in quality.table_row_counts(
        {**{n: sources[n] for n in RELATIONAL_SOURCES}, **reshape.flatten_infrastructure(
            *(sources[n] for n in DOCUMENT_SOURCES))}, LABELS).collect()}
    latest = {}
    for name in ("recursos", "incidencias"):
        # Incidents feed three tables, so the choice is made once and stored.
        path = scratch_path(spark, name)
        one_per_key(sources[name], ["id"], "_id").write.parquet(path)
        latest[name] = spark.read.schema(sources[name].schema).parquet(path)
    tables = {n: one_per_key(sources[n], list(schemas.ALL_TABLES[n].key)) for n in RELATIONAL_SOURCES}
    tables |= reshape.flatten_infrastructure(latest["recursos"], latest["incidencias"], sources["asignaciones"])
    tables |= {n: tables[n].distinct() for n in BRIDGES}

    kept, report = {}, []
    for table in load_order():
        checked = _with_reason(tables[table.name], table, kept)
        seen = Observation(f"clean_{table.name}")
        path = f"{out.rstrip('/')}/{table.name}"
        (checked.observe(seen, F.count("motivo").alias("aside"), F.count(F.lit(1)).alias("rows"))
         .withColumn("resultado", F.when(F.col("motivo").isNull(), KEPT).otherwise(ASIDE))
         .write.mode("overwrite").partitionBy("resultado").parquet(path))
        kept[table.name] = read_clean_table(spark, out, table.name, checked.schema)
        label, rows, aside = LABELS[table.name], seen.get["rows"], seen.get["aside"]
        report.append((label, read[label], read[label] - rows, aside, rows - aside))
    return spark.createDataFrame(sorted(report), REPORT_SCHEMA)


def read_clean_table(spark: SparkSession, out: str, name: str, schema: T.StructType | None = None,
                     state: str = KEPT) -> DataFrame:
    """The kept rows of one table, or with ``state="apartada"`` those set aside and why."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("resultado", T.StringType())]))
    rows = reader.parquet(f"{out.rstrip('/')}/{name}").where(F.col("resultado") == state).drop("resultado")
    return rows.drop("motivo") if state == KEPT else rows


def load_clean_lake_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = {n: read_table(spark, source_dir, n) for n in RELATIONAL_SOURCES + DOCUMENT_SOURCES}
    return load_clean_lake(spark, sources, scratch_path(spark, "clean-lake"))


def _clean_sql() -> str:
    """DuckDB statement of the report, for tables whose relational keys are unique."""
    parts = ["""
recursos_u AS (SELECT * FROM recursos QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1),
incidencias_u AS (SELECT * FROM incidencias QUALIFY row_number() OVER (PARTITION BY id ORDER BY _id DESC) = 1),
recurso_u AS (
  SELECT id, nombre_tecnico_locacion, tipo, manga.estado_acople AS estado_acople, manga.clase_max AS clase_max,
         radar.frecuencia AS frecuencia FROM recursos_u),
incidencia_u AS (SELECT id, gravedad, descripcion, tipo_incidencia, fecha_reporte, fecha_cierre FROM incidencias_u),
incidencia_afecta_recurso_u AS (
  SELECT DISTINCT id AS id_incidencia, e.recurso_id AS id_recurso
  FROM (SELECT id, unnest(afecta_recursos) AS e FROM incidencias_u)),
incidencia_retrasa_vuelo_u AS (
  SELECT DISTINCT id AS id_incidencia, e.vuelo_id AS id_vuelo
  FROM (SELECT id, unnest(retrasa_vuelos) AS e FROM incidencias_u)),
asignacion_u AS (SELECT DISTINCT vuelo_id AS id_vuelo, recurso_id AS id_recurso FROM asignaciones)"""]
    parse = ("coalesce(try_strptime({0}, '%Y-%m-%dT%H:%M:%SZ'), "
             "try_strptime({0}, '%Y-%m-%d %H:%M:%S+00:00')) IS NOT NULL")
    raw = {"recurso": "SELECT count(*) FROM recursos", "incidencia": "SELECT count(*) FROM incidencias",
           "incidencia_afecta_recurso": "SELECT coalesce(sum(len(afecta_recursos)), 0) FROM incidencias",
           "incidencia_retrasa_vuelo": "SELECT coalesce(sum(len(retrasa_vuelos)), 0) FROM incidencias",
           "asignacion": "SELECT count(*) FROM asignaciones"}
    counts = []
    for t in load_order():
        rules = []
        for c in t.columns:
            text = isinstance(c.dtype, T.StringType) or (t.name == "incidencia" and isinstance(c.dtype, T.TimestampType))
            if not c.nullable:
                rules.append(f"{c.name} IS NOT NULL" + (f" AND {c.name} <> ''" if text else ""))
            if c.length is not None:
                rules.append(f"coalesce(length({c.name}), 0) <= {c.length}")
            elif text and isinstance(c.dtype, T.TimestampType):
                rules.append(f"({c.name} IS NULL OR {c.name} = '' OR {parse.format(c.name)})")
        rules += [f"{column} IN (SELECT {key} FROM {parent}_ok)"
                  for child, column, parent, key in schemas.REFERENCES if child == t.name]
        source = f"{t.name}_u" if t.system == "ms3" else t.name
        parts.append(f"{t.name}_ok AS MATERIALIZED (SELECT * FROM {source} WHERE {' AND '.join(rules)})")
        counts.append(f"SELECT '{t.qualified}' AS tabla, ({raw.get(t.name, f'SELECT count(*) FROM {t.name}')})::BIGINT AS leidas, "
                      f"(SELECT count(*) FROM {source}) AS unicas, (SELECT count(*) FROM {t.name}_ok) AS conservadas")
    return ("WITH " + ",\n".join(parts) + "\nSELECT tabla, leidas, leidas - unicas AS repetidas, "
            "unicas - conservadas AS apartadas, conservadas FROM (" + "\nUNION ALL ".join(counts) + ")")


LOAD_CLEAN_LAKE_SQL = _clean_sql()
