"""Exact k-NN through the band join equals a brute-force search over all pairs.

The rows are made up for the test, with NULL cells, repeated points (equal
distances) and a constant attribute.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from talentscope.operators import crossval, folds, knn

KEYS = ["player_id", "position_id", "potential_label"]


def _table(spark, n=90, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        quality = rng.gauss(50, 12)
        cells = [None if rng.random() < 0.08 else float(round(quality + rng.gauss(0, 6))) for _ in range(4)]
        label = "highlighted" if quality + rng.gauss(0, 5) > 58 else "average"
        rows.append((1000 + i // 2, 2 + i % 9, label, *cells, 5.0))
    rows += [rows[0][:2] + ("average" if rows[0][2] == "highlighted" else "highlighted",) + rows[0][3:]]
    ddl = "player_id long, position_id int, potential_label string, `11` double, `12` double, `13` double, `14` double, `15` double"
    return spark.createDataFrame(rows, ddl)


def _brute_force(prepared_rows, k=5):
    out = {}
    for q in prepared_rows:
        if not q.is_test:
            continue
        cands = []
        for c in prepared_rows:
            if c.is_test or c.model_fold != q.model_fold:
                continue
            d = round(math.sqrt(sum((a - b) * (a - b) for a, b in zip(q.features, c.features))), 9)
            cands.append((d, c.player_id, c.position_id, c.potential_label, c.label))
        cands.sort()
        top = cands[:k]
        out[(q.player_id, q.position_id, q.potential_label)] = sum(t[4] for t in top) / len(top)
    return out


@pytest.mark.parametrize("bin_rows", [3, 64])
def test_exact_knn_matches_brute_force(spark, bin_rows):
    wide = _table(spark)
    attrs = ["11", "12", "13", "14", "15"]
    with_folds = folds.stratified_folds(wide, "potential_label", KEYS, 4, coarse_key="player_id")
    prepared = crossval.prepare_folds(with_folds, attrs, 4, KEYS).cache()
    try:
        expected = _brute_force(prepared.collect())
        got = knn.knn_predictions(prepared, KEYS, len(attrs), exact=True, bin_rows=bin_rows).collect()
        assert len(got) == wide.count()
        for r in got:
            assert r.score == pytest.approx(expected[(r.player_id, r.position_id, r.potential_label)])
            assert r.prediction == int(r.score > 0.5)
    finally:
        prepared.unpersist()


def test_approximate_knn_one_prediction_per_row(spark):
    wide = _table(spark, n=60, seed=3)
    attrs = ["11", "12", "13", "14", "15"]
    with_folds = folds.stratified_folds(wide, "potential_label", KEYS, 3, coarse_key="player_id")
    prepared = crossval.prepare_folds(with_folds, attrs, 3, KEYS)
    got = knn.knn_predictions(prepared, KEYS, len(attrs), exact=False, bin_rows=4)
    assert got.count() == wide.count()
    assert got.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
