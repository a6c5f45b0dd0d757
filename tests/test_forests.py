"""Full-depth trees: leaves are pure, any split between tasks gives the same tree, forests learn."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from talentscope.operators import forests

WIDTH = 4


def _rows(n: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    features = draw.integers(0, 40, (n, WIDTH)).astype(float)
    label = ((features[:, 0] > 20) ^ (features[:, 1] > 25) ^ (draw.random(n) < 0.05)).astype(int)
    return features, label


def _prepared(spark, features, label, folds=2):
    rows = [(i, i % folds, int(one), [float(x) for x in row]) for i, (row, one) in enumerate(zip(features, label, strict=True))]
    df = spark.createDataFrame(rows, "row long, fold int, label int, features array<double>")
    df = df.withColumn("model_fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    sizes = {fold: sum(i % folds != fold for i in range(len(rows))) for fold in range(folds)}
    return df.withColumn("is_test", F.col("fold") == F.col("model_fold")), sizes


def _scores(spark, params, task_rows, n=1200):
    features, label = _rows(n)
    prepared, sizes = _prepared(spark, features, label)
    scored = forests.held_out_scores(prepared, WIDTH, sizes, params, task_rows).collect()
    assert sorted(row.row for row in scored) == list(range(n))
    return label, np.array([row.score for row in sorted(scored)])


def test_leaves_are_pure_unless_rows_are_equal():
    features, label = _rows(3000)
    features[:2], label[:2] = features[0], [0, 1]
    rows = np.zeros(len(label), forests.row_type(WIDTH))
    rows["bins"], rows["label"] = features, label
    groups: dict[bytes, list[int]] = {}
    for row in rows:
        groups.setdefault(row["bins"].tobytes(), []).append(row["label"])
    wanted = [np.mean(groups[row["bins"].tobytes()]) for row in rows]
    for tried in (1, 2, WIDTH):
        shares = forests.leaf_shares(rows, np.ones(len(rows), np.int64), tried, np.random.default_rng(1))
        assert shares == pytest.approx(wanted)


def test_a_tree_that_is_split_between_tasks_is_the_same(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    label, whole = _scores(spark, forests.PRESETS["tree"], task_rows=10_000)
    assert np.mean((whole > 0.5) == label) > 0.8
    _, parted = _scores(spark, forests.PRESETS["tree"], task_rows=60)
    assert parted.tolist() == whole.tolist()


def test_forests_learn_however_they_are_dealt(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    params = forests.ForestParams(trees=12, bootstrap=True, every_feature=False)
    for task_rows in (10_000, 200):
        label, scores = _scores(spark, params, task_rows)
        assert np.mean((scores > 0.5) == label) > 0.85
        assert len(set(scores.tolist())) > 5


def test_a_saved_forest_gives_the_scores_of_its_trees(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    features, label = _rows(900)
    df = spark.createDataFrame([(i, int(one), row.tolist()) for i, (row, one) in enumerate(zip(features, label, strict=True))], "row long, label int, features array<double>")
    found = []
    for task_rows in (10_000, 60):
        forests.fit(df, WIDTH, len(label), forests.PRESETS["tree"], task_rows).save(f"{tmp_path}/{task_rows}")
        scored = forests.Forest.load(spark, f"{tmp_path}/{task_rows}").scores(df.select("row", "features"), WIDTH).collect()
        found.append([row.score for row in sorted(scored)])
    assert len(found[0]) == len(label) and found[0] == found[1]
    assert np.mean((np.array(found[0]) > 0.5) == label) > 0.98
