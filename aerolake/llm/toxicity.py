"""Toxicity scores from a small convolutional text classifier.

A word is the sum of three hashed embeddings: the word itself and its first four and five bytes, so that
inflected forms of a known stem count. Filters of several widths slide over the words, each keeps its
largest response in the text, and a logistic layer weighs those. The model is trained in numpy on a
bounded sample; scoring reads every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.labels import held_out, labelled_sample, logistic_calibration, sigmoid
from aerolake.llm.text import HashedText, text_blocks
from aerolake.sources.tables import read_table

WIDTHS = (1, 2, 3)
BUCKETS = 1 << 16
STEMS = (4, 5)
TOXIC_FROM = 0.3


def word_buckets(texts) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word, and where each text starts.

    Each text ends in padding words as wide as the widest filter, so no filter sees two texts and an
    empty text still has a row.
    """
    block = HashedText(texts)
    start, end, first = block.words()
    pad = max(WIDTHS) - 1
    rows = np.full((len(start) + pad * len(texts), 1 + len(STEMS)), BUCKETS, dtype=np.int32)
    at = np.arange(len(start)) + pad * np.repeat(np.arange(len(texts)), np.diff(first))
    ends = [end, *(np.minimum(start + size, end) for size in STEMS)]
    for column, stop in enumerate(ends):
        rows[at, column] = (block.hashes(start, stop) + np.uint64(column)) % np.uint64(BUCKETS)
    return rows, first[:-1] + pad * np.arange(len(texts))


@dataclass
class ToxicityModel:
    """Per-bucket filter responses (one slice per width and position), and the layers above them."""

    responses: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def margins(self, texts) -> np.ndarray:
        rows, first = word_buckets(texts)
        filters = self.biases.shape[1]
        near = self.responses[rows[:, 0]]
        for column in range(1, rows.shape[1]):
            near += self.responses[rows[:, column]]
        peaks, at = [], 0
        for width, bias in zip(WIDTHS, self.biases, strict=True):
            total = near[:, at : at + filters].copy()
            for step in range(1, width):
                low = at + step * filters
                total[:-step] += near[step:, low : low + filters]
            at += width * filters
            peaks.append(np.maximum(np.maximum.reduceat(total, first, axis=0) + bias, 0))
        return np.hstack(peaks) @ self.weights

    def scores(self, texts) -> np.ndarray:
        return sigmoid(self.slope * self.margins(texts) + self.intercept)


def fit_toxicity(
    sample: pd.DataFrame, share: float, size: int = 8, filters: int = 8, steps: int = 1400, seed: int = 1
) -> ToxicityModel:
    """Train on `text`, `lang` and `label` rows; `share` is the share of label 1 among all labelled rows.

    A fifth of the rows calibrates the scores; the others are passed over until about `steps` batches of
    32 have been seen, at least 8 times and at most 60 times.
    """
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS + 1, size)).astype(np.float32)
    embedding[BUCKETS] = 0
    kernels = [rng.normal(0, 0.5, (width, size, filters)).astype(np.float32) for width in WIDTHS]
    biases = np.zeros((len(WIDTHS), filters), dtype=np.float32)
    weights = rng.normal(0, 0.5, len(WIDTHS) * filters).astype(np.float32)
    seen = [np.full_like(x, 1e-4) for x in (embedding, *kernels, biases, weights)]
    offset, labels = 0.0, sample["label"].to_numpy(dtype=np.float32)
    texts = [word_buckets([text])[0] for text in sample["text"]]
    training = np.arange(len(texts)) % 5 > 0

    def adapt(values, past, change, rate=0.05):
        past += change * change
        values -= rate * change / np.sqrt(past)

    for _ in range(int(np.clip(32 * steps / max(1, training.sum()), 8, 60))):
        order = rng.permutation(np.flatnonzero(training))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            if not len(batch):
                continue
            rows = np.concatenate([texts[i] for i in batch])
            first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in batch])[:-1]))
            text_of = np.repeat(np.arange(len(batch)), np.diff(np.append(first, len(rows))))
            words = np.vstack([embedding[rows].sum(1), np.zeros((max(WIDTHS), size), np.float32)])
            peaks, places = [], []
            for kernel, bias in zip(kernels, biases, strict=True):
                total = sum(words[step : step + len(rows)] @ kernel[step] for step in range(len(kernel)))
                peak = np.maximum.reduceat(total, first, axis=0)
                row, column = np.nonzero(total == peak[text_of])
                _, at = np.unique(text_of[row] * filters + column, return_index=True)
                places.append(row[at].reshape(len(batch), filters))
                peaks.append(peak + bias)
            peaks = np.hstack(peaks)
            active = np.maximum(peaks, 0)
            wrong = (sigmoid(active @ weights + offset) - labels[batch]) / len(batch)
            back = (wrong[:, None] * weights * (peaks > 0)).astype(np.float32)
            adapt(weights, seen[-1], active.T @ wrong)
            offset -= 0.5 * wrong.sum()
            change_bias, touched, pulls = np.zeros_like(biases), [], []
            for k, (kernel, place) in enumerate(zip(kernels, places, strict=True)):
                pull = back[:, k * filters : (k + 1) * filters]
                change_bias[k] = pull.sum(0)
                change = np.empty_like(kernel)
                for step in range(len(kernel)):
                    at = np.minimum(place + step, len(rows) - 1)
                    change[step] = np.einsum("bfs,bf->sf", words[place + step], pull)
                    touched.append(rows[at].reshape(-1, rows.shape[1]))
                    pulls.append((pull[:, :, None] * kernel[step].T).reshape(-1, size))
                adapt(kernel, seen[1 + k], change)
            adapt(biases, seen[-2], change_bias)
            touched, pulls = np.concatenate(touched), np.concatenate(pulls)
            keys, inverse = np.unique(touched, return_inverse=True)
            change = np.zeros((len(keys), size), np.float32)
            np.add.at(change, inverse.ravel(), np.repeat(pulls, touched.shape[1], axis=0))
            past = seen[0][keys] + change * change
            seen[0][keys] = past
            embedding[keys] -= 0.05 * change / np.sqrt(past)
            embedding[BUCKETS] = 0

    responses = np.hstack([embedding @ kernel[step] for kernel in kernels for step in range(len(kernel))])
    model = ToxicityModel(np.ascontiguousarray(responses), biases, weights)
    check = sample[~training]
    if len(check):
        model.slope, model.intercept = logistic_calibration(
            model.margins(check["text"].tolist()), labels[~training], share
        )
        model.thresholds = language_thresholds(check, model.scores(check["text"].tolist()))
    return model


def language_thresholds(sample: pd.DataFrame, scores: np.ndarray) -> dict[str, float]:
    """Per language, the score that separates its labels best (by F1), midway between neighbours.

    Languages that lack one of the labels keep the general threshold.
    """
    found = {}
    for lang, rows in pd.DataFrame({"lang": sample["lang"].to_numpy(), "label": sample["label"].to_numpy(),
                                    "score": scores}).groupby("lang"):
        if rows["label"].nunique() == 2:
            rows = rows.sort_values("score", ascending=False)
            hits = rows["label"].cumsum().to_numpy()
            best = int(np.argmax(2 * hits / (np.arange(1, len(rows) + 1) + hits[-1])))
            ordered = np.append(rows["score"].to_numpy(), 0.0)
            found[str(lang)] = float((ordered[best] + ordered[best + 1]) / 2)
    return found


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`doc_id`, `score` (0 to 1), `language_threshold` and `toxic_for_language` of every document.

    Null and empty texts get the score of a text without words. The language only chooses the threshold.
    One row comes back per input row; other input columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(frames):
        for block in text_blocks(frames):
            scores = shared.value.scores(block["text"].tolist())
            limit = block["lang"].map(shared.value.thresholds).fillna(TOXIC_FROM).to_numpy(dtype=float)
            yield pd.DataFrame({"doc_id": block["doc_id"], "score": scores, "language_threshold": limit,
                                "toxic_for_language": scores >= limit})

    return documents.select("doc_id", "text", "lang").mapInPandas(
        score, "doc_id long, score double, language_threshold double, toxic_for_language boolean"
    )


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; a quarter of the ids is held out of training."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").where(~held_out("doc_id", 4, 2))
    model = fit_toxicity(*labelled_sample(documents, labels, "toxic"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out("doc_id", 4, 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "language_threshold",
        "toxic_for_language",
    )
