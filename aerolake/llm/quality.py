"""Text quality scores from a linear classifier over Naive Bayes weighted n-grams.

Two kinds of n-grams are marked as present or absent in a text: single words, and runs of one to three word
shapes (letter case, trailing punctuation, and whether the word repeats the one before). Each indicator is
scaled by its class log-count ratio; a hinge-loss linear model is fitted on top by dual coordinate descent.
The model is trained on a bounded sample; scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.labels import held_out, labelled_sample, logistic_calibration, sigmoid
from aerolake.llm.text import CHUNK_BYTES, WORD_BYTES, HashedText, keep_rows, mix, text_blocks
from aerolake.sources.tables import read_table

FEATURES = 1 << 18
#: Texts whose n-grams are held at once while the model is calibrated.
CALIBRATION_TEXTS = 64
GOOD_FROM = 0.7

_BYTES = np.arange(256)
#: 0 other, 1 upper case, 2 lower case, 3 digit, 4 part of a character beyond ASCII.
_CASE = np.select(
    [(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
     _BYTES >= 128], [1, 2, 3, 4], 0).astype(np.uint64)


def ngram_indicators(texts) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature of every n-gram present, each pair once, ordered by text."""
    block = HashedText(texts, lower=False)
    start, end, first = block.words(CHUNK_BYTES)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    if not len(start):
        return text_of, text_of
    word, data = block.hashes(start, end), block.data
    last = data[end - 1]
    second = data[np.minimum(start + 1, end - 1)]
    before = data[np.maximum(end - 2, start)]
    repeats = np.zeros(len(start), dtype=np.uint64)
    repeats[1:] = (word[1:] == word[:-1]) & (text_of[1:] == text_of[:-1])
    shape = (_CASE[data[start]] * np.uint64(5) + _CASE[second]) * np.uint64(4)
    shape += repeats * np.uint64(2) + (before == last)
    shape = shape * np.uint64(256) + np.where(WORD_BYTES[last], 0, last).astype(np.uint64) + np.uint64(1)
    found = [word]
    run = np.zeros(len(start), dtype=np.uint64)
    for size in range(3):
        # Runs that would begin in the text before repeat a shorter run, which is counted anyway.
        shifted = np.zeros_like(shape)
        shifted[size:] = np.where(text_of[size:] == text_of[: len(shape) - size], shape[: len(shape) - size], 0)
        run = run * np.uint64(1 << 20) + shifted
        found.append(mix(run + np.uint64(size)))
    keys = np.concatenate([x % np.uint64(FEATURES) for x in found]).astype(np.int64)
    pairs = np.unique(np.tile(text_of, len(found)) * FEATURES + keys)
    return pairs // FEATURES, pairs % FEATURES


@dataclass
class QualityModel:
    """Log-count ratio and weight of every feature; the calibration turns margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts) -> np.ndarray:
        text_of, feature = ngram_indicators(texts)
        total = np.bincount(text_of, self.weights[feature] * self.ratios[feature], len(texts))
        norm = np.sqrt(np.bincount(text_of, self.ratios[feature] ** 2, len(texts)))
        return total / np.maximum(norm, 1e-9) + self.bias

    def scores(self, texts) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


def fit_quality(sample: pd.DataFrame, share: float, cost: float = 1.0, passes: int = 12, seed: int = 1) -> QualityModel:
    """Train on `text` and `label` rows; `share` is the share of label 1 among all labelled rows.

    A fifth of the rows is kept for calibration. Of each text only its features stay in memory.
    """
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy(dtype=float)
    training = np.arange(len(texts)) % 5 > 0
    rows = [ngram_indicators([text])[1].astype(np.int32) for text in texts]
    counts = np.ones((2, FEATURES))
    for i in np.flatnonzero(training):
        counts[int(labels[i]), rows[i]] += 1
    counts /= np.array([[(training & (labels == y)).sum() + 2] for y in (0, 1)])
    ratios = np.log(counts[1] / counts[0])

    rng, model = np.random.default_rng(seed), QualityModel(ratios, np.zeros(FEATURES))
    norms = [max(np.linalg.norm(ratios[row]), 1e-9) for row in rows]
    side, dual = 2 * labels - 1, np.zeros(len(texts))
    curve = np.array([1.0 + (value := ratios[row] / norm) @ value for row, norm in zip(rows, norms, strict=True)])
    for _ in range(passes):
        for i in rng.permutation(np.flatnonzero(training)):
            value = ratios[rows[i]] / norms[i]
            slope = side[i] * (model.weights[rows[i]] @ value + model.bias) - 1
            moved = min(max(dual[i] - slope / curve[i], 0.0), cost)
            if moved != dual[i]:
                change = (moved - dual[i]) * side[i]
                model.weights[rows[i]] += change * value
                model.bias += change
                dual[i] = moved
    if (~training).any():
        kept = [texts[i] for i in np.flatnonzero(~training)]
        margins = [model.margins(kept[i : i + CALIBRATION_TEXTS]) for i in range(0, len(kept), CALIBRATION_TEXTS)]
        model.slope, model.intercept = logistic_calibration(np.concatenate(margins), labels[~training], share)
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` (0 to 1, higher is better) of every document.

    Null and empty texts get the score of a text without words. One row comes back per input row; other
    input columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames):
        for block in text_blocks(frames):
            yield pd.DataFrame({"doc_id": block["doc_id"], "score": shared.value.scores(block["text"].tolist())})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")


def keep_good(documents: DataFrame, model: QualityModel, threshold: float = GOOD_FROM) -> DataFrame:
    """The documents whose quality score reaches the threshold, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return keep_rows(documents, lambda texts: shared.value.scores(texts) >= threshold)


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of the labelled documents outside the held-out quarter of ids."""
    return fit_quality(*labelled_sample(documents, labels.where(~held_out("doc_id", 4, 2)), "quality"))


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training."""
    documents = read_table(spark, source_dir, "documents")
    model = quality_model(documents, read_table(spark, source_dir, "labels"))
    return score_quality(documents, model).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
