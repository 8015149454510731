"""Reshaping documents into tables and reconciling column spellings.

The infrastructure store holds three collections: resources with a tagged
bridge-or-radar sub-document, incidents with two embedded arrays of references,
and flight-to-resource assignments. These operators turn them into the five
relational lake tables. Every operator is a lazy projection or explode, so the
flattening runs as narrow stages fused with the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake import schemas
from aerolake.functions import text


def flatten_variants(df: DataFrame, parent: Sequence[str],
                     structs: Mapping[str, Sequence[str]]) -> DataFrame:
    """Parent columns followed by the fields of each sub-document, lifted to columns.

    A null or missing sub-document gives nulls in all of its columns.
    """
    cols = [F.col(c) for c in parent]
    for struct, fields in structs.items():
        cols += [F.col(f"{struct}.{f}").alias(f) for f in fields]
    return df.select(*cols)


def flatten_resources(recursos: DataFrame) -> DataFrame:
    """Resource documents to the ``recurso`` table, one row per document."""
    return flatten_variants(
        recursos, ["id", "nombre_tecnico_locacion", "tipo"],
        {"manga": ["estado_acople", "longitud", "clase_max"],
         "radar": ["rango_alcance", "frecuencia"]})


INCIDENT_SCALARS = ("id", "gravedad", "descripcion", "tipo_incidencia", "fecha_reporte",
                    "fecha_cierre")


def project_parent(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The scalar columns of a document, one row per document whatever its arrays hold."""
    return df.select(*columns)


def project_incidents(incidencias: DataFrame) -> DataFrame:
    """Incident documents to the ``incidencia`` table; timestamps stay text."""
    return project_parent(incidencias, INCIDENT_SCALARS)


def explode_bridge(df: DataFrame, key: str, array: str, field: str,
                   names: tuple[str, str]) -> DataFrame:
    """One ``(parent key, child id)`` row per array element.

    Null, missing or empty arrays give no rows; repeated elements and repeated
    documents give repeated rows. A null element field gives a null child id.
    """
    return (df.select(F.col(key).alias(names[0]), F.explode(array).alias("_e"))
            .select(names[0], F.col(f"_e.{field}").alias(names[1])))


def explode_incident_resources(incidencias: DataFrame) -> DataFrame:
    return explode_bridge(incidencias, "id", "afecta_recursos", "recurso_id",
                          ("id_incidencia", "id_recurso"))


def explode_incident_flights(incidencias: DataFrame) -> DataFrame:
    return explode_bridge(incidencias, "id", "retrasa_vuelos", "vuelo_id",
                          ("id_incidencia", "id_vuelo"))


def rename_columns(df: DataFrame, mapping: Mapping[str, str],
                   order: Sequence[str] | None = None) -> DataFrame:
    """Rename columns and optionally fix their order."""
    out = df.withColumnsRenamed(dict(mapping))
    return out.select(*order) if order else out


def rename_assignments(asignaciones: DataFrame) -> DataFrame:
    """Assignment documents to the ``asignacion`` table."""
    return rename_columns(asignaciones, {"vuelo_id": "id_vuelo", "recurso_id": "id_recurso"},
                          ["id_vuelo", "id_recurso"])


def reconcile_flight_spelling(vuelo: DataFrame) -> DataFrame:
    """The flight table under its canonical column names and order.

    Accepts the lake spelling (``numero``, ``aerolinea_ruc``) in any column order.
    Fails when both spellings of one column are present.
    """
    present = set(vuelo.columns)
    mapping = {}
    for lake, canonical in schemas.FLIGHT_LAKE_SPELLING.items():
        if lake in present and canonical in present:
            raise ValueError(f"vuelo has both {lake!r} and {canonical!r}")
        if lake in present:
            mapping[lake] = canonical
    return rename_columns(vuelo, mapping, schemas.VUELO.column_names)


def scrub_delimiter(df: DataFrame, columns: Sequence[str], delimiter: str = ",",
                    replacement: str = ";") -> DataFrame:
    """Replace the delimiter inside free-text columns; length is unchanged."""
    return df.withColumns({c: text.scrub_delimiter_col(c, delimiter, replacement) for c in columns})


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Empty text as null in the given columns."""
    return df.withColumns({c: text.blank_to_null(c) for c in columns})


def flatten_infrastructure(recursos: DataFrame, incidencias: DataFrame,
                           asignaciones: DataFrame,
                           scrub_descriptions: bool = False) -> dict[str, DataFrame]:
    """Three collections to the five infrastructure tables.

    ``scrub_descriptions`` replaces commas in incident descriptions, as the
    lake's comma-splitting readers need.
    """
    incidencia = project_incidents(incidencias)
    if scrub_descriptions:
        incidencia = scrub_delimiter(incidencia, ["descripcion"])
    return {
        "recurso": flatten_resources(recursos),
        "incidencia": incidencia,
        "incidencia_afecta_recurso": explode_incident_resources(incidencias),
        "incidencia_retrasa_vuelo": explode_incident_flights(incidencias),
        "asignacion": rename_assignments(asignaciones),
    }
