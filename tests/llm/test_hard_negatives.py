"""Hard negatives against a comparison of every anchor with every row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from regloom.llm import hard_negatives as H


def plain_negatives(rows):
    ids, labels = (np.array([r[i] for r in rows]) for i in (0, 1))
    x = np.floor(256 * np.array([r[2] for r in rows]))
    out = []
    for a in np.flatnonzero(ids % 100 == 0):
        score = (x @ x[a]).astype(int)
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and ids[j] != ids[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]]
            out += [(ids[a], ids[p], n, ids[j], score[p], score[j]) for n, j in enumerate(fit[:5], 1)]
    return sorted(tuple(map(int, r)) for r in out)


def run(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    return sorted(tuple(r) for r in H.mine_hard_negatives(df, F.col("vec_id") % 100 == 0).collect())


def test_clustered_rows_with_ties_match_all_pairs(spark, monkeypatch):
    """Many equal scores, one vector in a third of the rows, and small shares of cells."""
    monkeypatch.setattr(H, "CELL_ROWS", 150)
    monkeypatch.setattr(H, "FIRST_ROWS", 100)
    rng = np.random.default_rng(1)
    rows = [(i, int(rng.integers(0, 3)), (np.round(4 * rng.normal(size=4)) / 4).tolist()) for i in range(1200)]
    rows += [(i, i % 2, [1.0, 0.5, 0.0, 0.25]) for i in range(2000, 2600)]
    unsound = [(None, 1, [1.0] * 4), (5000, None, [1.0] * 4), (5100, 1, None), (5200, 1, [1.0, None, 1.0, 1.0]),
               (5300, 1, [float("nan")] * 4), (5400, 1, [])]
    assert run(spark, rows + unsound) == plain_negatives(rows)


def test_search_stops_before_far_cells():
    """In well separated clusters an anchor needn't visit every cell."""
    rng = np.random.default_rng(2)
    centres = 20 * rng.normal(size=(12, 8))
    x = np.repeat(centres, 50, axis=0) + rng.normal(size=(600, 8))
    index = H.MultiIndex.fit(x, 12)
    (first, far_first), (second, far_second) = index.place(x)
    cells = H.pd.DataFrame({"first": first, "second": second, "far_first": far_first, "far_second": far_second, "n": 1})
    index.describe(cells.groupby(["first", "second"]).agg(
        {"n": "sum", "far_first": "max", "far_second": "max"}).reset_index())
    scores = x @ x[0]
    floor = np.sort(scores)[-5]
    bounds = {cell: bound for bound, cell in index.by_bound(x[0])}
    assert list(bounds.values()) == sorted(bounds.values(), reverse=True)
    assert all(scores[i] <= bounds[first[i], second[i]] for i in range(600))
    assert sum(bound >= floor for bound in bounds.values()) < len(bounds) / 2


def test_few_rows(spark):
    assert run(spark, []) == []
    assert run(spark, [(100, 1, [1.0]), (101, 1, [1.0]), (102, 2, [0.9])]) == [(100, 101, 1, 102, 65536, 58880)]
