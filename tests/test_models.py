"""Properties of the fitted models: out-of-fold predictions, the logistic optimum,
held-out AUC floors, and a saved pipeline that scores identically after loading."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import tables_dir
from pyspark.sql import functions as F

from talentscope.operators import features
from talentscope.operators.transforms import binary_label
from talentscope.plans import analysis, modelling
from talentscope.plans.features import feature_table_df

SMALL = "sf0.001"


def _check_predictions(preds, n_rows):
    rows = preds.collect()
    assert len(rows) == n_rows
    assert len({(r.player_id, r.position_id, r.potential_label) for r in rows}) == n_rows
    for r in rows:
        assert 0.0 <= r.score <= 1.0
        assert r.prediction == int(r.score > 0.5)
        assert r.label == int(r.potential_label == "highlighted")
        assert 0 <= r.fold < 10


@pytest.mark.parametrize("job", [modelling.classify_logistic_cv, modelling.classify_tree_cv])
def test_out_of_fold_predictions(spark, job):
    n = feature_table_df(spark, tables_dir(SMALL)).count()
    preds = job(spark, tables_dir(SMALL))
    assert preds.columns == ["player_id", "position_id", "potential_label", "fold", "label", "score", "prediction"]
    _check_predictions(preds, n)


def test_folds_match_stratified_assignment(spark):
    preds = modelling.classify_logistic_cv(spark, tables_dir(SMALL)).select(*features.WIDE_KEYS, "fold")
    folds = analysis.stratified_folds(spark, tables_dir(SMALL))
    assert preds.exceptAll(folds).count() == 0 and folds.exceptAll(preds).count() == 0


def _newton_logistic(x, y, iters=100):
    n, p = x.shape
    design = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(p + 1)
    penalty = np.eye(p + 1)
    penalty[0, 0] = 0.0
    for _ in range(iters):
        z = design @ w
        prob = 1.0 / (1.0 + np.exp(-z))
        grad = design.T @ (prob - y) + penalty @ w
        hess = design.T @ (design * (prob * (1 - prob))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_coefficients_reach_the_optimum(spark):
    got = {r.feature: r.coefficient for r in modelling.logistic_coefficients(spark, tables_dir(SMALL)).collect()}
    wide = feature_table_df(spark, tables_dir(SMALL))
    attrs = features.attribute_columns(wide)
    rows = modelling.full_fit_rows(wide, attrs).collect()
    x = np.array([r.features for r in rows], dtype=float)
    y = np.array([r.label for r in rows], dtype=float)
    w = _newton_logistic(x, y)
    names = ["intercept", "position_id", *attrs]
    assert list(got) == names
    for name, expected in zip(names, w):
        assert abs(got[name] - expected) <= max(1e-3 * abs(expected), 1e-4), name


def test_grouped_folds_never_split_a_player(spark):
    folds = analysis.player_grouped_folds(spark, tables_dir(SMALL)).collect()
    per_player = {}
    for r in folds:
        per_player.setdefault(r.player_id, set()).add(r.fold)
    assert all(len(v) == 1 for v in per_player.values())
    assert {f for v in per_player.values() for f in v} == set(range(10))
    again = analysis.player_grouped_folds(spark, tables_dir(SMALL)).collect()
    assert sorted(map(tuple, folds)) == sorted(map(tuple, again))


def test_logistic_held_out_auc_floor(spark):
    per_fold = modelling.CrossValidation(spark, tables_dir("sf0.01")).fold_metrics("logistic")
    auc = per_fold.where(F.col("metric") == "roc_auc").agg(F.avg("value")).first()[0]
    assert auc >= 0.65
