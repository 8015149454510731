"""CSV lake files: typed and inferred reads, and the writer used by snapshots.

Lake files are UTF-8 with one header line, minimal quoting with doubled quotes,
and an empty field for null. Free text may hold commas, quotes, line breaks and
leading blanks, so readers parse quoted line breaks (``multiLine``) and nothing
trims. A multi-line CSV file is read by one task; the writers therefore leave
one part file per task rather than coalescing, so reads stay parallel.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake import schemas
from aerolake.functions.time import format_iso_utc, parse_timestamp

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


class LoadError(ValueError):
    """A lake file holds a value that does not fit its declared schema."""


def to_csv_text(df: DataFrame) -> DataFrame:
    """Columns as the text the lake files hold.

    Booleans become 1/0, timestamps ISO-8601 UTC text ('...T...Z', with decimals
    where a second is not whole), decimals plain text; other types use Spark's text form.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "1").when(~c, "0")
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = format_iso_utc(c, fractions=True)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


# Rows per part file. A CSV file whose fields may hold line breaks is read by a
# single task, so the file size bounds the work of one read task.
MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite",
              max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``df`` as a lake CSV dataset (a folder of part files) at ``path``."""
    (to_csv_text(df).write.mode(mode).options(**CSV_WRITE_OPTIONS)
     .option("maxRecordsPerFile", str(max_records_per_file)).csv(path))


def read_csv_text(spark: SparkSession, path: str | list[str], fail_fast: bool = True) -> DataFrame:
    """All columns as text, named by the header."""
    opts = dict(CSV_READ_OPTIONS)
    if not fail_fast:
        opts["mode"] = "PERMISSIVE"
    return spark.read.options(**opts).csv(path)


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, value-fits predicate) for one text column."""
    present = raw.isNotNull()
    if isinstance(dtype, T.StringType):
        return raw, F.lit(True)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        v = parse_timestamp(raw, fractions=True)
    elif isinstance(dtype, T.BooleanType):
        v = (F.when(raw == F.lit("1"), F.lit(True)).when(raw == F.lit("0"), F.lit(False))
             .otherwise(raw.try_cast("boolean")))
    elif isinstance(dtype, T.DecimalType):
        v = raw.try_cast(dtype)
        exact = raw.try_cast(T.DecimalType(38, 18))
        return v, ~present | (v.isNotNull() & (exact == v.cast(T.DecimalType(38, 18))))
    else:
        v = raw.try_cast(dtype)
    return v, ~present | v.isNotNull()


def cast_to_table(df: DataFrame, table: schemas.Table, fail_fast: bool = True,
                  label: str | None = None, keep: list[str] | None = None,
                  required: bool = False) -> DataFrame:
    """Typed columns of ``table`` from a text DataFrame.

    With ``fail_fast`` a value that does not parse or fit fails the job with an
    error naming the table and column, and with ``required`` so does an empty
    field of a NOT NULL column, which is null otherwise; the checks are part of
    the same scan, not an extra pass. Columns named in ``keep`` are
    carried through unchanged after the declared ones.
    """
    label = label or table.qualified
    cols = []
    for column in table.columns:
        raw = F.col(f"`{column.name}`")
        value, fits = _typed(raw, column.dtype)
        if fail_fast:
            value = F.when(~fits, F.raise_error(F.lit(
                f"{label}: value does not fit {column.name} {column.dtype.simpleString()}"))
            ).otherwise(value)
            if required and not column.nullable:
                value = F.when(raw.isNull(), F.raise_error(F.lit(
                    f"{label}: required column {column.name} is empty"))).otherwise(value)
        cols.append(value.cast(column.dtype).alias(column.name))
    return df.select(*cols, *(keep or []))


def read_csv_table(spark: SparkSession, path: str, table: schemas.Table,
                   fail_fast: bool = True,
                   renames: Mapping[str, str] | None = None) -> DataFrame:
    """Typed read of one lake CSV under its declared schema.

    Columns are matched by header name; ``renames`` maps other spellings to the
    declared names.
    """
    text = read_csv_text(spark, path, fail_fast)
    if renames:
        text = text.withColumnsRenamed({k: v for k, v in renames.items() if k in text.columns})
    missing = [c for c in table.column_names if c not in text.columns]
    if missing:
        raise LoadError(f"{table.qualified}: missing columns {missing} in {path}")
    return cast_to_table(text, table, fail_fast)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan with column types inferred from all values, as a lake crawler does.

    A column whose values are all whole numbers of up to 18 digits becomes bigint
    (so all-digit text ids such as a tax id become numbers), one whose values are
    all ISO-8601 times in either source form a timestamp. Anything else stays
    text, as it was written, and so does a column without values.
    """
    text = read_csv_text(spark, path)
    kinds = {"number": lambda c: F.col(c).rlike(r"^[+-]?[0-9]{1,18}$"),
             "time": lambda c: parse_timestamp(F.col(c)).isNotNull()}
    fits = text.agg(*[F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), fit(f"`{c}`"))).alias(f"{kind}{i}")
                      for i, c in enumerate(text.columns) for kind, fit in kinds.items()]).first()
    typed = []
    for i, name in enumerate(text.columns):
        column = F.col(f"`{name}`")
        if fits[f"number{i}"]:
            column = column.cast("bigint")
        elif fits[f"time{i}"]:
            column = parse_timestamp(column)
        typed.append(column.alias(name))
    return text.select(*typed)
