"""Declared schemas of the airport lake: types, lengths, keys and references.

The source databases declare primary keys, NOT NULL and VARCHAR lengths but no
foreign keys. Spark readers enforce none of it, so the declarations live here and
the audits in ``aerolake.operators.quality`` check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    """One declared column: Spark type, VARCHAR length (if any) and nullability."""

    name: str
    dtype: T.DataType
    length: int | None = None
    nullable: bool = False


@dataclass(frozen=True)
class Table:
    """One lake table: its source system, columns and primary key."""

    name: str
    system: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    documents: bool = False
    notes: dict = field(default_factory=dict)

    @property
    def qualified(self) -> str:
        return f"{self.system}.{self.name}"

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def struct(self, nullable: bool = True) -> T.StructType:
        """Spark schema; file readers treat every field as nullable."""
        return T.StructType([T.StructField(c.name, c.dtype, nullable or c.nullable)
                             for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _s(name, n=None, nullable=False):
    return Column(name, T.StringType(), n, nullable)


def _id(name, nullable=False):
    return Column(name, T.LongType(), None, nullable)


def _dec(name, p, s, nullable=False):
    return Column(name, T.DecimalType(p, s), None, nullable)


TS = T.TimestampType()

# Passenger system (MS1).
CATEGORIA_MIGRATORIA = Table("categoria_migratoria", "ms1", (
    _id("id"), _s("nombre", 30), _dec("tarifa", 10, 2)), ("id",))
PERSONA = Table("persona", "ms1", (
    _id("id_persona"), _s("nombre", 50), _s("apellido", 50),
    Column("fecha_nacimiento", T.DateType())), ("id_persona",))
PASAJERO = Table("pasajero", "ms1", (
    _id("id_persona"), _s("tipo_documento", 30), _s("numero_documento", 15),
    _id("id_categoria")), ("id_persona",))
TICKET = Table("ticket", "ms1", (
    _id("id_ticket"), _dec("precio", 10, 2), Column("fecha_emision", T.DateType()),
    _s("estado_boarding", 20), _id("id_vuelo"), _id("id_persona")), ("id_ticket",))
CHECKIN = Table("checkin", "ms1", (
    _id("id_ticket"), Column("fecha_hora", TS), _s("counter", 10),
    Column("con_equipaje", T.BooleanType())), ("id_ticket",))
EQUIPAJE = Table("equipaje", "ms1", (
    _s("id", 20), _dec("peso", 6, 2), _id("id_persona"), _id("id_vuelo")), ("id",))

# Flight system (MS2).
AEROLINEA = Table("aerolinea", "ms2", (
    _s("ruc", 11), _s("nombre", 50), _s("alianza", 20)), ("ruc",))
AERONAVE = Table("aeronave", "ms2", (
    _s("placa", 11), _s("modelo", 50), _s("fabricante", 50),
    Column("capacidad", T.IntegerType()), _s("clase", 10)), ("placa",))
ASIENTO = Table("asiento", "ms2", (_s("codigo", 5), _s("placa_aeronave", 11)),
                ("codigo", "placa_aeronave"))
EMPLEADO = Table("empleado", "ms2", (
    _id("id"), _s("nombre", 50), _s("apellido", 50),
    Column("fecha_nacimiento", T.DateType())), ("id",))
TRIPULACION = Table("tripulacion", "ms2", (_id("id_empleado"), _s("num_licencia", 20)),
                    ("id_empleado",))
OPERATIVO_TIERRA = Table("operativo_tierra", "ms2", (
    _id("id_empleado"), _s("area_operativa", 30)), ("id_empleado",))
VUELO = Table("vuelo", "ms2", (
    _id("id"), _s("num_vuelo", 10), Column("hora_programada", TS),
    Column("hora_real", TS, None, True), _s("estado", 15), _s("tipo", 15),
    _s("origen", 4), _s("destino", 4), _s("placa_aeronave", 11),
    _s("ruc_aerolinea", 11)), ("id",))
OPERA_TRIPULACION = Table("opera_tripulacion", "ms2", (_id("id_empleado"), _id("id_vuelo")),
                          ("id_empleado", "id_vuelo"))

# Infrastructure system (MS3), flattened from documents.
RECURSO = Table("recurso", "ms3", (
    _id("id"), _s("nombre_tecnico_locacion", 100), _s("tipo", 10),
    _s("estado_acople", 20, True), _dec("longitud", 6, 2, True), _s("clase_max", 10, True),
    Column("rango_alcance", T.IntegerType(), None, True), _s("frecuencia", 20, True)), ("id",))
INCIDENCIA = Table("incidencia", "ms3", (
    _id("id"), _s("gravedad", 15), _s("descripcion"), _s("tipo_incidencia", 30),
    Column("fecha_reporte", TS), Column("fecha_cierre", TS, None, True)), ("id",))
INCIDENCIA_AFECTA_RECURSO = Table("incidencia_afecta_recurso", "ms3", (
    _id("id_incidencia"), _id("id_recurso")), ("id_incidencia", "id_recurso"))
INCIDENCIA_RETRASA_VUELO = Table("incidencia_retrasa_vuelo", "ms3", (
    _id("id_incidencia"), _id("id_vuelo")), ("id_incidencia", "id_vuelo"))
ASIGNACION = Table("asignacion", "ms3", (_id("id_vuelo"), _id("id_recurso")),
                   ("id_vuelo", "id_recurso"))

MS1_TABLES = (PERSONA, PASAJERO, TICKET, CHECKIN, EQUIPAJE, CATEGORIA_MIGRATORIA)
MS2_TABLES = (AEROLINEA, AERONAVE, VUELO, ASIENTO, EMPLEADO, TRIPULACION, OPERATIVO_TIERRA,
              OPERA_TRIPULACION)
MS3_TABLES = (RECURSO, INCIDENCIA, INCIDENCIA_AFECTA_RECURSO, INCIDENCIA_RETRASA_VUELO,
              ASIGNACION)
ALL_TABLES = {t.name: t for t in MS1_TABLES + MS2_TABLES + MS3_TABLES}

# The fourteen tables the audits cover: the source tables of MS1 and MS2 that the
# lake receives, and the five tables flattened from the MS3 documents.
AUDITED_TABLES = (PERSONA, PASAJERO, TICKET, CHECKIN, EQUIPAJE, CATEGORIA_MIGRATORIA,
                  AEROLINEA, AERONAVE, VUELO, RECURSO, INCIDENCIA, INCIDENCIA_AFECTA_RECURSO,
                  INCIDENCIA_RETRASA_VUELO, ASIGNACION)

# Soft references: (child table, child column, parent table, parent column).
REFERENCES = (
    ("pasajero", "id_persona", "persona", "id_persona"),
    ("pasajero", "id_categoria", "categoria_migratoria", "id"),
    ("ticket", "id_persona", "pasajero", "id_persona"),
    ("equipaje", "id_persona", "pasajero", "id_persona"),
    ("checkin", "id_ticket", "ticket", "id_ticket"),
    ("vuelo", "ruc_aerolinea", "aerolinea", "ruc"),
    ("vuelo", "placa_aeronave", "aeronave", "placa"),
    ("ticket", "id_vuelo", "vuelo", "id"),
    ("equipaje", "id_vuelo", "vuelo", "id"),
    ("incidencia_retrasa_vuelo", "id_vuelo", "vuelo", "id"),
    ("asignacion", "id_vuelo", "vuelo", "id"),
    ("incidencia_afecta_recurso", "id_recurso", "recurso", "id"),
    ("asignacion", "id_recurso", "recurso", "id"),
    ("incidencia_afecta_recurso", "id_incidencia", "incidencia", "id"),
    ("incidencia_retrasa_vuelo", "id_incidencia", "incidencia", "id"),
)

# Document collections of the infrastructure store, as declared to the readers.
RECURSOS_DOC = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("nombre_tecnico_locacion", T.StringType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("manga", T.StructType([
        T.StructField("estado_acople", T.StringType()),
        T.StructField("longitud", T.DecimalType(6, 2)),
        T.StructField("clase_max", T.StringType())])),
    T.StructField("radar", T.StructType([
        T.StructField("rango_alcance", T.IntegerType()),
        T.StructField("frecuencia", T.StringType())])),
])
INCIDENCIAS_DOC = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gravedad", T.StringType()),
    T.StructField("descripcion", T.StringType()),
    T.StructField("tipo_incidencia", T.StringType()),
    T.StructField("fecha_reporte", T.StringType()),
    T.StructField("fecha_cierre", T.StringType()),
    T.StructField("afecta_recursos", T.ArrayType(T.StructType([
        T.StructField("recurso_id", T.LongType())]))),
    T.StructField("retrasa_vuelos", T.ArrayType(T.StructType([
        T.StructField("vuelo_id", T.LongType())]))),
])
ASIGNACIONES_DOC = T.StructType([
    T.StructField("vuelo_id", T.LongType()),
    T.StructField("recurso_id", T.LongType()),
])


def with_store_id(schema: T.StructType) -> T.StructType:
    """The collection schema with the store-assigned ``_id`` in front."""
    return T.StructType([T.StructField("_id", T.StringType())] + list(schema.fields))


# Flight columns as spelled in the lake, mapped to the canonical names.
FLIGHT_LAKE_SPELLING = {"numero": "num_vuelo", "aerolinea_ruc": "ruc_aerolinea"}
