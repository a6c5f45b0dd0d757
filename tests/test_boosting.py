"""Boosted trees on made-up rows, and the tuned model's search."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from conftest import tables_dir

from talentscope.operators import boosting
from talentscope.plans import modelling, tuning
from talentscope.sources.store import STORE_CONF


def made_up_rows(n: int = 600) -> tuple[np.ndarray, np.ndarray]:
    rows = np.random.default_rng(2).normal(size=(n, 5))
    return rows, ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)


def test_boosting_learns_an_interaction_and_keeps_its_limits():
    rows, labels = made_up_rows()
    for name, params in boosting.PRESETS.items():
        model = boosting.fit(rows[:400], labels[:400], replace(params, trees=60, rate=0.3))
        right = (model.scores(rows[400:])[:, 0] > 0.5) == labels[400:]
        assert right.mean() > 0.9, name
        assert max((tree.left == 0).sum() for tree in model.trees) <= params.leaves


def test_first_trees_are_the_shorter_model_and_share_is_drawn_per_tree():
    rows, labels = made_up_rows(200)
    params = boosting.BoostingParams(trees=8, rate=0.1, depth=4, leaves=16, feature_share=0.4)
    long, short = boosting.fit(rows, labels, params), boosting.fit(rows, labels, replace(params, trees=3))
    assert np.array_equal(long.scores(rows, [3, 8])[:, 0], short.scores(rows)[:, 0])
    assert all(len(set(tree.feature[tree.left > 0])) <= 2 for tree in long.trees)
    assert boosting.fit(rows, np.ones(200), params).scores(rows).min() > 0.99


def test_only_nodes_that_may_be_split_are_counted(monkeypatch):
    rows, labels = made_up_rows(200)
    counted, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda bins, *rest, **named: counted.append(len(bins)) or count(bins, *rest, **named))
    (tree,) = boosting.fit(rows, labels, boosting.BoostingParams(trees=1, rate=0.1, depth=1, leaves=2)).trees
    assert len(tree.left) == 3
    assert sum(counted) <= 2 * rows.size


def test_models_are_fitted_by_task(spark):
    rows, labels = made_up_rows(300)
    table = spark.createDataFrame([(i % 3, r.tolist(), int(y)) for i, (r, y) in enumerate(zip(rows, labels, strict=True))], "task int, features array<double>, label int")
    params = [replace(boosting.PRESETS["gbm"], trees=n) for n in (1, 2, 3, 4)]
    assert [len(model.trees) for model in boosting.fit_models(table, 100, params)] == [1, 2, 3, 0]


def test_the_tuned_models_error_builds_the_feature_table_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tuning, "TREE_COUNTS", [2, 4])
    monkeypatch.setattr(tuning, "GRID", [(rate, trees, share) for rate in tuning.LEARNING_RATES for trees in (2, 4) for share in tuning.FEATURE_FRACTIONS])
    built, build = [], modelling.write_feature_table
    for plan in (modelling, tuning):
        monkeypatch.setattr(plan, "write_feature_table", lambda *given: built.append(given) or build(*given), raising=False)
    spark.conf.set(STORE_CONF, str(tmp_path))
    try:
        assert 0 <= tuning.cv_rmse(spark, tables_dir("sf0.001")).first().rmse <= 1
    finally:
        spark.conf.unset(STORE_CONF)
    assert len(built) == 1
