"""Groups of near-equal vectors against all pairs, on small invented vectors."""

import numpy as np

from aerolake.llm import near_vectors as nv

SCHEMA = "vec_id long, embedding array<double>, id string, copies string"


def brute(rows):
    ids = [i for i, _ in rows]
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    group = np.array(ids)
    while True:
        lower = np.array([group[row].min() for row in near])
        if (lower == group).all():
            return {i: (int(n) - 1, int(g), bool(g == i)) for i, n, g in zip(ids, near.sum(1), group)}
        group = lower


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nv, "CLUSTER_ROWS", 60)
    monkeypatch.setattr(nv, "BLOCK_ROWS", 50)
    random = np.random.default_rng(1)
    base = random.normal(size=(60, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 7] + 0.02 * random.normal(size=16)).tolist()) for i in range(200)]
    rows += [(400 + i, (2 * base[3]).tolist()) for i in range(20)]  # copies of one another, scaled from another row
    chain = [[float(np.cos(0.3 * i)), float(np.sin(0.3 * i))] + [0.0] * 14 for i in range(12)]  # only neighbours are linked
    rows += [(500 - i, v) for i, v in enumerate(chain)]
    odd = [(600, None), (601, [0.0] * 16), (602, [None] * 16), (603, [float("nan")] * 16), (604, [float("inf")] * 16), (605, [])]
    table = spark.createDataFrame([(*r, "x", None) for r in [*rows, rows[0], *odd]], SCHEMA)
    got = {r[0]: tuple(r)[1:] for r in nv.near_vectors(table).collect()}
    want = brute(rows) | {i: (0, i, True) for i, _ in odd}
    assert got.keys() == want.keys()
    found, true = sum(v[0] for v in got.values()), sum(v[0] for v in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert found >= 0.99 * true
    assert sum(got[i] == want[i] for i in want) >= 0.98 * len(want)


def test_empty_table(spark):
    assert nv.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_range_search_finds_a_whole_crowd():
    random = np.random.default_rng(2)
    units = np.concatenate([random.normal(size=(300, 32)), random.normal(size=32) + 0.05 * random.normal(size=(300, 32))])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    graph = nv.pruned_graph(units)
    assert graph.shape == (600, nv.DEGREE)
    query, place = nv.range_search(units, graph, np.arange(600))
    # The search alone may miss some; comparing whole groups makes up for that.
    assert len(set(zip(query, place, strict=True))) >= 0.9 * (units @ units.T >= 0.95).sum()
