"""Hard negatives against a plain ranking of all rows, on small invented vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import negatives
from aerolake.llm.negatives import fill_windows, hard_negatives, paired

SCHEMA = "vec_id long, label int, embedding array<float>, anchor_id string, block string"


def plain(rows):
    """Every anchor's windows, from sorted lists of all its scores."""
    whole = {i: (label, [int(np.floor(256 * float(x))) for x in v]) for i, label, v in rows}
    found = []
    for anchor, (label, vector) in whole.items():
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fit = [r for r in ranked if r[2] != label and 80 * -score <= 100 * -r[0] <= 100 * -score][:5]
            found += [(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [7, 8192])
def test_equals_a_plain_ranking(spark, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 3)
    random = np.random.default_rng(3)
    # Few distinct values, so that many scores tie; negative scores and all-zero vectors occur.
    rows = [(i, int(random.integers(0, 3)), random.integers(-1, 3, 4).astype(np.float32).tolist()) for i in range(120)]
    rows.append((200, 7, [1.0, 1.0, 1.0, 1.0]))  # the only one of its label
    odd = [(201, None, [1.0] * 4), (202, 1, None), (203, 1, [1.0, None, 0.0, 0.0]), (204, 1, [float("nan")] * 4),
           (205, 1, [float("inf"), 0.0, 0.0, 0.0]), (None, 1, [1.0] * 4), rows[10]]
    table = spark.createDataFrame([(*r, "x", None) for r in rows + odd], SCHEMA)
    got = sorted(map(tuple, hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    assert got == plain(rows)
    assert any(r[4] == r[5] for r in got)


def test_empty_table(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_anchors_are_not_collected_for_a_broadcast(spark, tmp_dir):
    spark.range(3).selectExpr("id anchor_block").write.parquet(f"{tmp_dir}/anchors")
    spark.range(4).selectExpr("int(id) block").write.parquet(f"{tmp_dir}/blocks")
    pairs = paired(spark.read.parquet(f"{tmp_dir}/anchors"), spark.read.parquet(f"{tmp_dir}/blocks"), 4)
    assert pairs.count() == 12
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_windows_close_when_full_or_out_of_reach():
    keys = [(1, -100, 0, 5), (1, -100, 1, 6), (1, -90, 0, 7), *[(1, -85, 1, i) for i in range(10, 16)], (1, -75, 1, 20), (2, -75, 1, 20)]
    found = list(fill_windows((key, None) for key in keys))
    assert [r[3] for r in found if r[1] == 5] == [6, 10, 11, 12, 13]
    assert [r[3] for r in found if r[1] == 7] == [10, 11, 12, 13, 14]
    assert len(found) == 10
