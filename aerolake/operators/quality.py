"""Load-constraint audits: duplicate keys, missing values, type breaches,
orphan references and row counts.

Spark file readers enforce no key, NOT NULL, length or reference constraint, so
each audit returns its violations as a DataFrame. Each audit over many tables is
one union of per-table aggregates: every table is scanned once per audit, with
only the audited columns read, and aggregation is partial before the shuffle.
Identical counts of keys (``vuelo.id`` serves four references and the search for
duplicates) are shuffled once within the one plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions.time import parse_timestamp


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def _counted(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of ``columns``, nulls included: ``columns, veces``.

    No filter precedes the count, so a plan that needs the same counts for keys and
    for references shuffles them once.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("veces"))


def duplicate_keys(tables: Mapping[str, DataFrame],
                   keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Key values occurring more than once: ``tabla, clave, veces``.

    ``clave`` joins the key values as text with '|' in key order, null as empty
    text; nulls group together. Text compares exactly.
    """
    frames = []
    for name, key in keys.items():
        clave = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
        frames.append(_counted(tables[name], key)
                      .where(F.col("veces") > 1)
                      .select(F.lit(name).alias("tabla"), clave.alias("clave"), "veces"))
    return _union(frames)


def duplicate_values(df: DataFrame, columns: Sequence[str], id_column: str,
                     count_name: str = "pasajeros") -> DataFrame:
    """Value combinations held by more than one row, with the smallest row id.

    Rows with a null in any of ``columns`` are not considered.
    """
    cond = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (df.where(cond).groupBy(*columns)
            .agg(F.count(F.lit(1)).alias(count_name), F.min(id_column).alias(f"min_{id_column}"))
            .where(F.col(count_name) > 1))


def null_violations(tables: Mapping[str, DataFrame],
                    required: Mapping[str, Sequence[str]]) -> DataFrame:
    """Missing values in required columns: ``tabla, columna, nulos`` (non-zero only).

    Missing means null, or empty text for text columns.
    """
    frames = []
    for name, cols in required.items():
        df = tables[name]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(_missing(df, c)).alias(c) for c in cols])
        frames.append(counts.unpivot([], list(cols), "columna", "nulos")
                      .select(F.lit(name).alias("tabla"), "columna",
                              F.col("nulos").cast("long").alias("nulos")))
    return _union(frames).where(F.col("nulos") > 0)


def _type_rules(df: DataFrame, column: schemas.Column) -> list[tuple[str, Column]]:
    """(rule, violation predicate) pairs for one declared column."""
    c = F.col(column.name)
    actual = df.schema[column.name].dataType
    declared = column.dtype
    rules: list[tuple[str, Column]] = []
    present = c.isNotNull()
    if isinstance(actual, T.StringType):
        present = present & (c != F.lit(""))
    if isinstance(declared, T.StringType):
        if column.length is not None:
            rules.append(("longitud", present & (F.length(c.cast("string")) > column.length)))
        return rules
    if isinstance(declared, T.TimestampType) and isinstance(actual, T.StringType):
        rules.append(("formato", present & parse_timestamp(c).isNull()))
        return rules
    if isinstance(declared, (T.DateType, T.BooleanType)) and isinstance(actual, T.StringType):
        rules.append(("formato", present & c.try_cast(declared).isNull()))
        return rules
    if isinstance(declared, T.DecimalType):
        value = c
        if isinstance(actual, T.StringType):
            value = c.try_cast(T.DecimalType(38, 10))
            rules.append(("formato", present & value.isNull()))
        if isinstance(actual, (T.StringType, T.DecimalType, T.LongType, T.IntegerType)):
            limit = F.lit(str(10 ** (declared.precision - declared.scale))).cast("decimal(38,0)")
            too_wide = F.abs(value.cast("decimal(38,10)")) >= limit
            if isinstance(actual, T.DecimalType) and actual.scale > declared.scale:
                too_fine = value != F.round(value, declared.scale)
            elif isinstance(actual, T.StringType):
                too_fine = value != F.round(value, declared.scale)
            else:
                too_fine = F.lit(False)
            rules.append(("decimal", present & value.isNotNull() & (too_wide | too_fine)))
        return rules
    if isinstance(declared, (T.IntegerType, T.LongType)):
        bound = 2 ** 31 if isinstance(declared, T.IntegerType) else 2 ** 63
        value = c
        if isinstance(actual, T.StringType):
            value = c.try_cast(T.DecimalType(38, 0))
            rules.append(("formato", present & value.isNull()))
        fits = isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType)) or (
            isinstance(actual, T.LongType) and isinstance(declared, T.LongType))
        if not fits:
            wide = value.cast("decimal(38,0)")
            lo = F.lit(str(-bound)).cast("decimal(38,0)")
            hi = F.lit(str(bound)).cast("decimal(38,0)")
            rules.append(("entero", present & value.isNotNull() & ((wide >= hi) | (wide < lo))))
    return rules


def type_violations(tables: Mapping[str, DataFrame],
                    declared: Mapping[str, schemas.Table]) -> DataFrame:
    """Values that would not load under the declared DDL:
    ``tabla, columna, regla, violaciones`` for non-zero counts.

    Rules: 'longitud' (text longer than VARCHAR(n), in characters), 'decimal'
    (more integer digits or decimals than DECIMAL(p,s) allows), 'entero' (out of
    the integer type's range) and 'formato' (text that does not parse).
    """
    frames = []
    for name, table in declared.items():
        df = tables[name]
        checks = []
        for column in table.columns:
            for rule, pred in _type_rules(df, column):
                checks.append((column.name, rule, pred))
        if not checks:
            continue
        aliases = [f"{rule}:{col}" for col, rule, _ in checks]
        counts = df.agg(*[F.count_if(p).alias(a) for (_, _, p), a in zip(checks, aliases)])
        label = F.split(F.col("_k"), ":", 2)
        frames.append(counts.unpivot([], aliases, "_k", "violaciones")
                      .select(F.lit(name).alias("tabla"), label[1].alias("columna"),
                              label[0].alias("regla"),
                              F.col("violaciones").cast("long").alias("violaciones")))
    return _union(frames).where(F.col("violaciones") > 0)


def orphan_rows(child: DataFrame, column: str, parent: DataFrame,
                parent_column: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key (left anti join)."""
    keys = parent.select(F.col(parent_column).alias("_k"))
    return (child.where(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_k"), "left_anti"))


def orphan_references(tables: Mapping[str, DataFrame],
                      references: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Orphan counts per reference, zeros included: ``tabla, columna, padre, huerfanos``.

    Child values are counted per distinct value before the join, so a value shared
    by a large share of the rows (a frequent traveller, a large airline) is collapsed
    map-side instead of skewing the join. The join is a full one because any other
    would filter nulls from the parent's keys, whose counts ``duplicate_keys`` shares.
    """
    frames = []
    for child, column, parent, parent_column in references:
        values = _counted(tables[child], [column]).toDF("_v", "_n")
        keys = _counted(tables[parent], [parent_column]).toDF("_k", "_found")
        unknown = F.when(F.col("_v").isNotNull() & F.col("_found").isNull(), F.col("_n"))
        frames.append(values.join(keys, F.col("_v") == F.col("_k"), "full")
                      .agg(F.coalesce(F.sum(unknown), F.lit(0)).cast("long").alias("huerfanos"))
                      .select(F.lit(child).alias("tabla"), F.lit(column).alias("columna"),
                              F.lit(parent).alias("padre"), "huerfanos"))
    return _union(frames)


def table_row_counts(tables: Mapping[str, DataFrame], labels: Mapping[str, str]) -> DataFrame:
    """Row count per table under its label (``tabla, filas``), ordered by label."""
    frames = [tables[name].agg(F.count(F.lit(1)).alias("filas"))
              .select(F.lit(label).alias("tabla"), "filas")
              for name, label in labels.items()]
    return _union(frames).orderBy("tabla")


def row_rules(df: DataFrame, table: schemas.Table) -> list[tuple[str, str, Column]]:
    """(column, rule, violation predicate) of every value rule a row can break:
    'nulo' for missing required values, then the type rules."""
    missing = [(c.name, "nulo", _missing(df, c.name)) for c in table.columns if not c.nullable]
    return missing + [(c.name, rule, broken) for c in table.columns
                      for rule, broken in _type_rules(df, c)]


def value_violations(tables: Mapping[str, DataFrame],
                     declared: Mapping[str, schemas.Table]) -> DataFrame:
    """Missing required values and type breaches from one pass over each table:
    ``tabla, regla, columna, filas`` (non-zero only; regla 'nulo' or a type rule).

    Both audits read every column of a table; counting them in the same
    aggregate scans each table once instead of twice.
    """
    frames = []
    for name, table in declared.items():
        df = tables[name]
        checks = row_rules(df, table)
        if not checks:
            continue
        # Each count is named "<rule>:<column>" and the names become rows.
        aliases = [f"{rule}:{col}" for col, rule, _ in checks]
        counts = df.agg(*[F.count_if(p).alias(a) for (_, _, p), a in zip(checks, aliases)])
        label = F.split(F.col("_k"), ":", 2)
        frames.append(counts.unpivot([], aliases, "_k", "filas")
                      .select(F.lit(name).alias("tabla"), label[0].alias("regla"),
                              label[1].alias("columna"), F.col("filas").cast("long")
                              .alias("filas")))
    return _union(frames).where(F.col("filas") > 0)


def quality_report(duplicates: DataFrame, keys: Mapping[str, Sequence[str]],
                   values: DataFrame, orphans: DataFrame) -> DataFrame:
    """All breaches in one table: ``tabla, regla, columna, filas`` (non-zero only).

    ``values`` comes from ``value_violations``. Duplicate keys count the rows
    whose key value occurs more than once.
    """
    key_names = F.create_map(*[x for name, key in keys.items()
                               for x in (F.lit(name), F.lit(",".join(key)))])
    dup = (duplicates.groupBy("tabla").agg(F.sum("veces").cast("long").alias("filas"))
           .select("tabla", F.lit("clave_duplicada").alias("regla"),
                   key_names[F.col("tabla")].alias("columna"), "filas"))
    orp = (orphans.where(F.col("huerfanos") > 0)
           .select("tabla", F.lit("huerfano").alias("regla"), "columna",
                   F.col("huerfanos").alias("filas")))
    return _union([dup, values, orp]).where(F.col("filas") > 0)
