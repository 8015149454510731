"""Incident types suggested from descriptions, to find incidents filed under a wrong type."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.sources.tables import read_table

#: Words the model knows, the most frequent ones.
VOCABULARY = 20_000


def suggest_incident_types(incidencias: DataFrame, held_out: int = 5) -> DataFrame:
    """``tipo_sugerido`` and ``confianza`` for every incident document, learned from descriptions alone.

    A multinomial naive Bayes model over word counts learns from the documents whose id is not divisible by
    ``held_out``; ``evaluado`` marks the others. A description is split at everything but letters and digits. One
    without known words, or without text, gets the most frequent type. Documents without a recorded type are not
    learned from; if none is left to learn from, nothing is suggested.
    """
    rows = incidencias.select(
        "_id", "tipo_incidencia", F.coalesce("descripcion", F.lit("")).alias("descripcion"),
        F.coalesce(F.col("id") % held_out == 0, F.lit(False)).alias("evaluado"))
    known = rows.where(~F.col("evaluado") & F.col("tipo_incidencia").isNotNull())
    if known.where(F.col("descripcion").rlike(r"[\p{L}\p{N}]")).isEmpty():
        return rows.select("_id", "tipo_incidencia", F.lit(None).cast("string").alias("tipo_sugerido"),
                           F.lit(None).cast("double").alias("confianza"), "evaluado")
    words = [RegexTokenizer(inputCol="descripcion", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
             CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY)]
    types = StringIndexer(inputCol="tipo_incidencia", outputCol="label").fit(known)
    model = Pipeline(stages=[*words, NaiveBayes(smoothing=0.1)]).fit(types.transform(known))
    named = IndexToString(inputCol="prediction", outputCol="tipo_sugerido", labels=types.labels)
    return named.transform(model.transform(rows)).select(
        "_id", "tipo_incidencia", "tipo_sugerido", F.array_max(vector_to_array("probability")).alias("confianza"), "evaluado")


def suggest_incident_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return suggest_incident_types(read_table(spark, source_dir, "incidencias"))
