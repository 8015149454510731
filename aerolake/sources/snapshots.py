"""The dated snapshot layout of the lake: ``<root>/raw/<system>/<table>/<date>/``.

Each run date holds one full copy of a table, written as ``<table>.csv`` (a CSV
dataset of part files). A run replaces only its own date. Readers pick exactly
one date, or read all dates tagged with their date, and never mix them
silently: every date is a full copy, so a plain read of the whole prefix would
count each row once per date.
"""

from __future__ import annotations

from functools import reduce

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.sources.csv import cast_to_table, read_csv_text, write_csv

DATE_DIR = re.compile(r"^\d{4}-\d{2}-\d{2}$")
DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


def table_dir(root: str, system: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{system}/{table}"


def snapshot_path(root: str, system: str, table: str, date: str) -> str:
    """Path of one table's snapshot file for one run date."""
    return f"{table_dir(root, system, table)}/{date}/{table}.csv"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` on any Hadoop file system; [] if absent."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _is_date(name: str) -> bool:
    if not DATE_DIR.match(name):
        return False
    try:
        dt.date.fromisoformat(name)
    except ValueError:
        return False
    return True


def snapshot_dates(spark: SparkSession, root: str, system: str, table: str) -> list[str]:
    """Run dates present for a table, ascending; non-date folders are ignored."""
    return [d for d in list_dirs(spark, table_dir(root, system, table)) if _is_date(d)]


def resolve_date(spark: SparkSession, root: str, system: str, table: str,
                 date: str = "latest") -> str:
    """The chosen snapshot date: the greatest for 'latest', else the given one."""
    dates = snapshot_dates(spark, root, system, table)
    if date == "latest":
        if not dates:
            raise FileNotFoundError(f"no snapshot of {system}.{table} under {root}")
        return dates[-1]
    if date not in dates:
        raise FileNotFoundError(f"no snapshot of {system}.{table} dated {date} under {root}")
    return date


def write_snapshot(df: DataFrame, root: str, system: str, table: str, date: str,
                   on_empty: str = "header") -> tuple[int, str | None]:
    """Write one table's snapshot for ``date`` and return ``(rows, path)``.

    ``on_empty='skip'`` writes nothing for an empty table (path ``None``), unless
    that date already has files, which then keep only their header;
    ``'header'`` writes a header-only file. Writing the same date again replaces
    that date only. Rows are counted during the write, in the same pass.
    """
    if on_empty not in ("skip", "header"):
        raise ValueError(f"on_empty must be 'skip' or 'header', not {on_empty!r}")
    path = snapshot_path(root, system, table, date)
    if on_empty == "skip" and df.isEmpty():
        if path_exists(df.sparkSession, path):
            # An earlier run of this date wrote rows that the source no longer has.
            write_csv(df, path)
        return 0, None
    obs = Observation(f"rows_{system}_{table}")
    write_csv(df.observe(obs, F.count(F.lit(1)).alias("filas")), path)
    return int(obs.get["filas"]), path


def read_snapshot(spark: SparkSession, root: str, table: schemas.Table, date: str = "latest",
                  renames: dict[str, str] | None = None, fail_fast: bool = True) -> DataFrame:
    """One snapshot of a table, typed by its declared schema.

    ``fail_fast=False`` reads leniently: a value that does not parse is null.
    The flight table is accepted in either spelling unless ``renames`` is given.
    """
    chosen = resolve_date(spark, root, table.system, table.name, date)
    text = read_csv_text(spark, snapshot_path(root, table.system, table.name, chosen), fail_fast)
    renames = _default_renames(table, renames)
    if renames:
        text = text.withColumnsRenamed({k: v for k, v in renames.items() if k in text.columns})
    return cast_to_table(text, table, fail_fast)


def _default_renames(table: schemas.Table, renames: dict[str, str] | None) -> dict[str, str]:
    """Renames to apply: the given ones, or the flight table's lake spelling."""
    if renames is not None:
        return renames
    return dict(schemas.FLIGHT_LAKE_SPELLING) if table.name == "vuelo" else {}


def _date_of_file() -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"),
                            r"/(\d{4}-\d{2}-\d{2})/[^/]+\.csv/", 1).try_cast("date")


def read_snapshot_history(spark: SparkSession, root: str, table: schemas.Table,
                          renames: dict[str, str] | None = None) -> DataFrame:
    """Every dated snapshot of a table, typed, with a ``snapshot_date`` column."""
    dates = snapshot_dates(spark, root, table.system, table.name)
    if not dates:
        raise FileNotFoundError(f"no snapshot of {table.qualified} under {root}")
    renames = _default_renames(table, renames)
    # A CSV scan names its columns by one header, so dates are read together only
    # where their headers agree.
    by_header: dict[tuple[str, ...], list[str]] = {}
    for date in dates:
        path = snapshot_path(root, table.system, table.name, date)
        by_header.setdefault(tuple(read_csv_text(spark, path).columns), []).append(path)
    parts = []
    for header, paths in by_header.items():
        text = read_csv_text(spark, paths)
        text = text.withColumnsRenamed({k: v for k, v in renames.items() if k in header})
        dated = text.withColumn("snapshot_date", _date_of_file())
        parts.append(cast_to_table(dated, table, keep=["snapshot_date"]))
    return reduce(DataFrame.unionByName, parts)
