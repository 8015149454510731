"""A copy of the passenger data that names nobody, yet joins and counts like the original."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_TABLES = ("persona", "pasajero", "ticket", "equipaje")


def keyed_hash(value, key: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a value's text, as hexadecimal text; null stays null.

    Without the key no value can be tried against a hash. ``purpose`` keeps equal texts of different kinds apart.
    """
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in secret).hex())) for pad in (0x36, 0x5C))
    text = F.concat(F.lit(f"{purpose}:"), F.col(value).cast("string")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def pseudonymous(table: DataFrame, key: str) -> DataFrame:
    """One passenger table without ids, names and document numbers of people.

    ``id_persona`` gives way to ``viajero`` and ``numero_documento`` to a keyed hash; ``fecha_nacimiento`` becomes
    1 January of its year; other columns stay as they are.
    """
    columns = []
    for name in table.columns:
        if name == "id_persona":
            columns.append(keyed_hash(name, key, name).alias("viajero"))
        elif name == "numero_documento":
            columns.append(keyed_hash(name, key, name).alias(name))
        elif name == "fecha_nacimiento":
            columns.append(F.trunc(name, "year").alias(name))
        elif name not in ("nombre", "apellido"):
            columns.append(F.col(name))
    return table.select(columns)


def publish_pseudonymous_lake(tables: dict[str, DataFrame], root: str, key: str) -> DataFrame:
    """Write the four passenger tables without personal data to ``<root>/<table>`` and return the published tickets.

    All rows are kept, orphans and repeats included. The same key gives the same ``viajero`` in all tables and runs,
    another key changes them all. Fails if there is a copy at ``root`` already, or if the key is empty.

    Rows are stored in an order that follows from the published values alone: people are often stored by id, and
    their place would give the id away. The key is never written, but Spark's plans show it: keep event logs of this
    job from the readers of the copy.
    """
    if not key:
        raise ValueError("a secret key is needed")
    spark = tables["ticket"].sparkSession
    for name in PUBLISHED_TABLES:
        copy = pseudonymous(tables[name], key)
        copy.repartition(*copy.columns).sortWithinPartitions("viajero").write.parquet(f"{root.rstrip('/')}/{name}")
    return published_table(spark, root, "ticket")


def published_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")
