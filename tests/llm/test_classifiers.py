"""Classifiers and language-model scores on small invented texts."""

import re
import tracemalloc

import numpy as np
import pandas as pd

from aerolake.llm.quality import fit_quality, keep_good, score_quality
from aerolake.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, lang string, score string"


def invented(marks, rows=600, seed=3):
    """Texts of random words; half of them hold one of the marks. Made up for the test."""
    rng = np.random.default_rng(seed)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    labels = np.arange(rows) % 2
    texts = [" ".join(rng.choice(words, 20).tolist() + ([str(rng.choice(marks))] if y else []) + ["end"]) for y in labels]
    return pd.DataFrame({"text": texts, "lang": "en", "label": labels})


def test_toxicity_separates_unseen_texts_and_takes_odd_rows(spark):
    model = fit_toxicity(invented(["zzrude", "yyvile"]), 0.5)
    unseen = invented(["zzrude", "yyvile"], rows=100, seed=9)
    assert ((model.scores(unseen["text"].tolist()) >= 0.5) == unseen["label"]).mean() > 0.95
    rows = [(1, None, None, "x"), (2, "", "en", "x"), (3, "zzrude " * 50_000, "en", None), (3, "zzrude", "en", "x")]
    found = score_toxicity(spark.createDataFrame(rows, DOCS), model).collect()
    assert sorted(r["doc_id"] for r in found) == [1, 2, 3, 3]
    assert all(0 <= r["score"] <= 1 for r in found)
    assert score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


def test_quality_keeps_good_rows_with_all_columns(spark):
    sample = invented(["!!!", "###"])
    sample["label"] = 1 - sample["label"]
    model = fit_quality(sample, 0.5)
    docs = spark.createDataFrame([(1, sample["text"][0], "en", "a"), (2, sample["text"][1], None, None)], DOCS)
    assert [tuple(r) for r in keep_good(docs, model, 0.5).collect()] == [(1, sample["text"][0], "en", "a")]
    assert score_quality(spark.createDataFrame([(None, None, None, None)], DOCS), model).count() == 1


def test_quality_is_fitted_in_little_memory():
    sample = invented(["!!!", "###"], rows=2000)
    sample["text"] = sample["text"] * 100
    tracemalloc.start()
    try:
        fit_quality(sample, 0.5, passes=1)
        assert tracemalloc.get_traced_memory()[1] < 100 << 20
    finally:
        tracemalloc.stop()
