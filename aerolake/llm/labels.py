"""Labelled training samples of a documented, bounded size."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the rows kept out of training: those whose key falls into one hash fold."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    target: str,
    per_class: int = 4000,
    max_chars: int = 50_000,
) -> tuple[pd.DataFrame, float]:
    """Training texts with `lang` and `label`, and the share of label 1 among all labelled rows.

    At most `per_class` documents of each class are taken, in the order of a hash of their id, so the
    sample is the same in every run and never outgrows the driver. Texts over `max_chars` characters are
    not used for training. A document labelled twice counts once, with its higher label; labels other
    than 0 and 1 are ignored.
    """
    known = labels.where(F.col(target).isin(0, 1)).groupBy("doc_id").agg(F.max(target).alias("label"))
    sizes = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    rows = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang")
        .where(F.length("text") <= max_chars)
        .join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id")
        .toArrow().to_pandas()
        .sort_values(["doc_id", "text"], ignore_index=True)
    )
    return rows, sizes.get(1, 0) / max(1, sum(sizes.values()))


def logistic_calibration(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities under the given share of label 1.

    Each class weighs as much as it does among all labelled rows, whatever the sample's balance.
    """
    positive = labels > 0
    if positive.all() or not positive.any():
        return 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    weight = np.where(positive, share / positive.sum(), (1 - share) / (~positive).sum())
    # Targets just inside 0 and 1 keep the slope finite when the classes separate.
    target = np.where(positive, 1 - 1 / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    solution = np.zeros(2)
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(design @ solution, -35, 35)))
        slope = design.T @ (weight * (guess - target)) + 1e-6 * solution
        curve = (design * (weight * guess * (1 - guess))[:, None]).T @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        solution -= step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(solution[0]), float(solution[1])


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -35, 35)))
