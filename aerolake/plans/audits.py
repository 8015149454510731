"""Audits of the lake tables against their declared constraints.

Every audit covers the fourteen lake tables: the nine passenger and flight
tables as received and the five infrastructure tables flattened from documents
(copies included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.operators import quality
from aerolake.plans.lake import lake_tables
from aerolake.sources.csv import read_csv_text
from aerolake.sources.snapshots import snapshot_dates, snapshot_path
from aerolake.sources.tables import read_table

KEYS = {t.name: t.key for t in schemas.AUDITED_TABLES}
REQUIRED = {t.name: [c.name for c in t.columns if not c.nullable]
            for t in schemas.AUDITED_TABLES}
DECLARED = {t.name: t for t in schemas.AUDITED_TABLES}
LABELS = {t.name: t.qualified for t in schemas.AUDITED_TABLES}


def duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(lake_tables(spark, source_dir), KEYS)


def null_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_violations(lake_tables(spark, source_dir), REQUIRED)


def type_violations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.type_violations(lake_tables(spark, source_dir), DECLARED)


def orphan_references_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_references(lake_tables(spark, source_dir), schemas.REFERENCES)


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_row_counts(lake_tables(spark, source_dir), LABELS)


def lake_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint breach of the lake in one table."""
    return quality.quality_report(
        quality.duplicate_keys(tables, KEYS), KEYS,
        quality.value_violations(tables, DECLARED),
        quality.orphan_references(tables, schemas.REFERENCES))


def lake_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_quality_report(lake_tables(spark, source_dir))


def duplicate_passenger_documents(pasajero: DataFrame) -> DataFrame:
    """Identity documents (type and number) held by more than one passenger."""
    return quality.duplicate_values(pasajero, ["tipo_documento", "numero_documento"],
                                    "id_persona", "pasajeros")


def duplicate_passenger_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_passenger_documents(read_table(spark, source_dir, "pasajero"))


# DuckDB statements of the audits over the source tables, as independent checks.
# The five infrastructure tables are defined from the documents in a prelude.
_LAKE_PRELUDE = """
WITH recurso AS (
  SELECT id, nombre_tecnico_locacion, tipo, manga.estado_acople AS estado_acople,
         manga.longitud AS longitud, manga.clase_max AS clase_max,
         radar.rango_alcance AS rango_alcance, radar.frecuencia AS frecuencia
  FROM recursos),
incidencia AS (
  SELECT id, gravedad, descripcion, tipo_incidencia, fecha_reporte, fecha_cierre
  FROM incidencias),
incidencia_afecta_recurso AS (
  SELECT id AS id_incidencia, e.recurso_id AS id_recurso
  FROM (SELECT id, unnest(afecta_recursos) AS e FROM incidencias)),
incidencia_retrasa_vuelo AS (
  SELECT id AS id_incidencia, e.vuelo_id AS id_vuelo
  FROM (SELECT id, unnest(retrasa_vuelos) AS e FROM incidencias)),
asignacion AS (SELECT vuelo_id AS id_vuelo, recurso_id AS id_recurso FROM asignaciones)
"""

# Columns held as text in the lake tables although declared as timestamps.
_TEXT_TIMESTAMPS = {("incidencia", "fecha_reporte"), ("incidencia", "fecha_cierre")}
_ISO_PARSE = ("coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ'), "
              "try_strptime({c}, '%Y-%m-%d %H:%M:%S+00:00'))")


def _is_text(table: str, column: schemas.Column) -> bool:
    return isinstance(column.dtype, T.StringType) or (table, column.name) in _TEXT_TIMESTAMPS


def _dup_sql() -> str:
    parts = []
    for t in schemas.AUDITED_TABLES:
        clave = ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in t.key)
        parts.append(f"SELECT '{t.name}' AS tabla, concat_ws('|', {clave}) AS clave, "
                     f"count(*)::BIGINT AS veces FROM {t.name} GROUP BY {', '.join(t.key)} "
                     f"HAVING count(*) > 1")
    return "\n UNION ALL ".join(parts)


def _null_sql() -> str:
    parts = []
    for t in schemas.AUDITED_TABLES:
        for c in t.columns:
            if c.nullable:
                continue
            cond = f"{c.name} IS NULL" + (f" OR {c.name} = ''" if _is_text(t.name, c) else "")
            parts.append(f"SELECT '{t.name}' AS tabla, '{c.name}' AS columna, "
                         f"count(*) FILTER (WHERE {cond})::BIGINT AS nulos FROM {t.name}")
    return "SELECT * FROM (" + "\n UNION ALL ".join(parts) + ") WHERE nulos > 0"


def _type_sql() -> str:
    parts = []
    for t in schemas.AUDITED_TABLES:
        for c in t.columns:
            if (t.name, c.name) in _TEXT_TIMESTAMPS:
                cond = (f"{c.name} IS NOT NULL AND {c.name} <> '' AND "
                        f"{_ISO_PARSE.format(c=c.name)} IS NULL")
                rule = "formato"
            elif c.length is not None:
                cond = f"length({c.name}) > {c.length}"
                rule = "longitud"
            else:
                continue
            parts.append(f"SELECT '{t.name}' AS tabla, '{c.name}' AS columna, '{rule}' AS regla, "
                         f"count(*) FILTER (WHERE {cond})::BIGINT AS violaciones FROM {t.name}")
    return "SELECT * FROM (" + "\n UNION ALL ".join(parts) + ") WHERE violaciones > 0"


def _orphan_sql() -> str:
    parts = []
    for child, col, parent, pcol in schemas.REFERENCES:
        parts.append(f"SELECT '{child}' AS tabla, '{col}' AS columna, '{parent}' AS padre, "
                     f"count(*)::BIGINT AS huerfanos FROM {child} c WHERE c.{col} IS NOT NULL "
                     f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})")
    return "\n UNION ALL ".join(parts)


def _counts_sql() -> str:
    parts = [f"SELECT '{t.qualified}' AS tabla, count(*)::BIGINT AS filas FROM {t.name}"
             for t in schemas.AUDITED_TABLES]
    return "SELECT * FROM (" + "\n UNION ALL ".join(parts) + ") ORDER BY tabla"


def _report_sql() -> str:
    key_case = " ".join(f"WHEN '{t.name}' THEN '{','.join(t.key)}'"
                        for t in schemas.AUDITED_TABLES)
    return f"""
SELECT * FROM (
  SELECT tabla, 'clave_duplicada' AS regla, CASE tabla {key_case} END AS columna,
         sum(veces)::BIGINT AS filas FROM ({_dup_sql()}) GROUP BY tabla
  UNION ALL SELECT tabla, 'nulo', columna, nulos FROM ({_null_sql()})
  UNION ALL SELECT tabla, regla, columna, violaciones FROM ({_type_sql()})
  UNION ALL SELECT tabla, 'huerfano', columna, huerfanos FROM ({_orphan_sql()})
) WHERE filas > 0
"""


DUPLICATE_KEYS_SQL = _LAKE_PRELUDE + _dup_sql()
NULL_VIOLATIONS_SQL = _LAKE_PRELUDE + _null_sql()
TYPE_VIOLATIONS_SQL = _LAKE_PRELUDE + _type_sql()
ORPHAN_REFERENCES_SQL = _LAKE_PRELUDE + _orphan_sql()
TABLE_ROW_COUNTS_SQL = _LAKE_PRELUDE + _counts_sql()
LAKE_QUALITY_REPORT_SQL = _LAKE_PRELUDE + _report_sql()

DUPLICATE_PASSENGER_DOCUMENTS_SQL = """
SELECT tipo_documento, numero_documento, count(*)::BIGINT AS pasajeros,
       min(id_persona) AS min_id_persona
FROM pasajero WHERE tipo_documento IS NOT NULL AND numero_documento IS NOT NULL
GROUP BY tipo_documento, numero_documento HAVING count(*) > 1
"""


def lake_snapshot_tables(spark: SparkSession, root: str, date: str = "latest"
                         ) -> dict[str, DataFrame]:
    """The audited tables of one lake snapshot as text, as the files hold them.

    Tables without a snapshot for the date are left out here; flight columns in the
    lake spelling are renamed to the declared names.
    """
    tables = {}
    for t in schemas.AUDITED_TABLES:
        dates = snapshot_dates(spark, root, t.system, t.name)
        chosen = (dates[-1] if dates else None) if date == "latest" else (
            date if date in dates else None)
        if chosen is None:
            continue
        text = read_csv_text(spark, snapshot_path(root, t.system, t.name, chosen),
                             fail_fast=False)
        if t.name == "vuelo":
            text = text.withColumnsRenamed({k: v for k, v in schemas.FLIGHT_LAKE_SPELLING.items()
                                            if k in text.columns})
        tables[t.name] = text
    return tables


def audit_lake_snapshot(spark: SparkSession, root: str, date: str = "latest") -> DataFrame:
    """The quality report over the raw lake files of one snapshot, before any
    typed load: on text, the type rules also catch values that do not parse.

    A table without a snapshot is a breach of its own (``tabla_ausente``, one row)
    and counts as empty, so every link to it is an orphan."""
    tables = lake_snapshot_tables(spark, root, date)
    absent = [t for t in schemas.AUDITED_TABLES if t.name not in tables]
    for t in absent:
        tables[t.name] = spark.createDataFrame([], ", ".join(
            f"`{c}` string" for c in t.column_names))
    report = quality.quality_report(quality.duplicate_keys(tables, KEYS), KEYS,
                                    quality.value_violations(tables, DECLARED),
                                    quality.orphan_references(tables, schemas.REFERENCES))
    return report.unionByName(spark.createDataFrame(
        [(t.name, "tabla_ausente", None, 1) for t in absent], report.schema))
