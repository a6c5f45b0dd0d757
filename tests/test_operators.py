"""Hand-computed cases for the operators, on small rows built here.

The ids, scores and labels below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from talentscope.operators import (
    cleaning,
    features,
    folds,
    metrics,
    profiling,
    statistics,
    transforms,
)
from talentscope.operators.ranking import row_positions, running_totals

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
RATINGS_DDL = (
    "task_response_id long, match_id long, evaluator_id long, player_id long, position_id int, "
    "analysis_id long, attribute_id int, attribute_value double, submitted_at timestamp"
)
VERDICTS_DDL = (
    "task_response_id long, match_id long, evaluator_id long, player_id long, "
    "potential_label string, decided_at timestamp"
)


def _ratings(spark, rows):
    return spark.createDataFrame(rows, RATINGS_DDL)


def test_join_filters_and_pivot(spark):
    # task, match, scout, player, position, analysis, attribute, value
    rows = [
        (1, 10, 7, 100, 2, 1, 1, 60.0),
        (1, 10, 7, 100, 2, 1, 2, 40.0),
        (2, 11, 7, 100, 2, 2, 1, 80.0),
        (3, 12, 8, 100, 2, 3, 1, 90.0),
        (1, 10, 7, 101, 1, 4, 1, 50.0),
        (1, 10, 7, 102, 5, 5, 1, 20.0),
        (1, 10, 7, 103, 5, 6, 1, 55.0),
        (1, 10, 7, 104, 9, 7, 3, None),
    ]
    ratings = _ratings(spark, [(*r, T0) for r in rows])
    verdicts = spark.createDataFrame(
        [
            (1, 10, 7, 100, "average", T0),
            (2, 11, 7, 100, "average", T0),
            (3, 12, 8, 100, "highlighted", T0),
            (1, 10, 7, 101, "average", T0),
            (1, 10, 7, 102, "below_average", T0),
            (1, 10, 7, 104, "average", T0),
        ],
        VERDICTS_DDL,
    )
    labelled = features.attach_labels(cleaning.clean_ratings(ratings), cleaning.current_verdicts(verdicts))
    assert labelled.count() == 8
    assert features.exclude(labelled, "position_id", 1).count() == 7
    kept = features.outfield(labelled)
    assert kept.count() == 6
    wide = features.feature_table(kept)
    assert wide.columns == ["player_id", "position_id", "potential_label", "1", "2"]
    got = sorted(tuple(r) for r in wide.collect())
    assert got == [(100, 2, "average", 70.0, 40.0), (100, 2, "highlighted", 90.0, None)]


def test_clean_ratings_resolves_repeats_corrections_and_range(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, 1, 1, 1, 2, 9, 1, 50.0, T0),
        (1, 1, 1, 1, 2, 9, 1, 50.0, T0),  # exact repeat
        (1, 1, 1, 1, 2, 9, 1, 70.0, later),  # correction wins
        (1, 1, 1, 1, 2, 9, 2, 999.0, later),  # impossible score
        (1, 1, 1, 1, 2, 9, 2, 30.0, T0),
        (1, 1, 1, 1, 2, 9, 3, float("nan"), T0),  # NaN is a missing score
        (1, 1, 1, 1, 2, 9, 4, None, later),  # NULL loses a tie only to a value
        (1, 1, 1, 1, 2, 9, 4, 20.0, later),
    ]
    ratings = _ratings(spark, rows)
    clean = {(r.attribute_id): r.attribute_value for r in cleaning.clean_ratings(ratings).collect()}
    assert clean == {1: 70.0, 2: 30.0, 3: None, 4: 20.0}
    rejects = sorted((r.attribute_id, r.attribute_value, r.reason) for r in cleaning.rating_rejects(ratings).collect())
    assert rejects == [
        (1, 50.0, "repeat"),
        (1, 50.0, "superseded"),
        (2, 999.0, "out_of_range"),
        (4, None, "superseded"),
    ]
    assert cleaning.clean_ratings(ratings).count() + len(rejects) == len(rows)


def test_current_verdicts_canonical_latest_and_ties(spark):
    later = T0 + dt.timedelta(hours=1)
    verdicts = spark.createDataFrame(
        [
            (1, 1, 1, 1, " Highlighted", T0),
            (1, 1, 1, 1, "AVERAGE", later),
            (2, 2, 2, 2, "below average", T0),
            (3, 3, 3, 3, "average", T0),
            (3, 3, 3, 3, "highlighted", T0),
            (4, 4, 4, 4, "undecided", T0),
            (5, 5, 5, 5, None, T0),
        ],
        VERDICTS_DDL,
    )
    got = {r.player_id: r.potential_label for r in cleaning.current_verdicts(verdicts).collect()}
    assert got == {1: "average", 2: "below_average", 3: "highlighted"}
    ratings = _ratings(spark, [(1, 1, 1, 1, 2, 1, 1, 5.0, T0)])
    reasons = sorted((r.player_id, r.reason) for r in cleaning.verdict_rejects(verdicts, ratings).collect())
    assert reasons == [(2, "orphan"), (3, "orphan"), (3, "orphan"), (4, "unknown_label"), (5, "missing_label")]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    row = profiling.exact_quantiles(df, ["x"]).first()
    assert [round(row[n], 6) for n in profiling.QUANTILE_NAMES] == [1.0, 1.1, 2.0, 2.9, 2.98, 3.0]


def test_exact_quantiles_across_ranges_match_single_range(spark):
    # Same data split into many ranges must give the same quantiles.
    values = [(float(v % 37), float(v)) for v in range(500)]
    df = spark.createDataFrame(values, "a double, b double")
    expected = profiling.exact_quantiles(df, ["a", "b"]).orderBy("column_name").collect()
    counts = profiling.long_numeric_values(df, ["a", "b"]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    small = running_totals(counts, ["column_name"], ["value"], {"before": F.col("cnt")}, "value", 10_000,
                           inclusive=False, rows_per_range=50)
    plain = running_totals(counts, ["column_name"], ["value"], {"before": F.col("cnt")}, "value", 10_000,
                           inclusive=False, rows_per_range=10**9)
    assert sorted(map(tuple, small.select("column_name", "value", "before").collect())) == sorted(
        map(tuple, plain.select("column_name", "value", "before").collect())
    )
    assert [r.column_name for r in expected] == ["a", "b"]
    assert expected[1].q50 == 249.5


def test_approx_quantiles_extremes_exact(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1000)] + [(None,)], "x double")
    row = profiling.approx_quantiles(df, ["x"]).first()
    assert row.q00 == 0.0 and row.q100 == 999.0
    assert abs(row.q50 - 499.5) <= 2.0


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (None, 9.0, 5.0)], "`1` double, `2` double, `3` double"
    )
    got = {(r.attribute_a, r.attribute_b): r.corr for r in statistics.correlation_matrix(df, ["1", "2", "3"]).collect()}
    assert round(got[(1, 2)], 9) == 1.0 and round(got[(2, 1)], 9) == 1.0
    assert got[(1, 3)] is None and got[(3, 3)] is None
    assert len(got) == 9


def test_label_encode_sorted(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",)], "v string")
    assert [r.code for r in transforms.label_encode(df, "v", "code").collect()] == [1, 1, 0]


def test_standardize_population(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "`1` double, `2` double")
    rows = transforms.standardize(df, ["1", "2"]).collect()
    assert [round(r["1"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["2"] for r in rows] == [0.0, 0.0, 0.0]


def test_stratified_folds_rule(spark):
    labels = [0, 0, 1, 0, 0, 1, 0, 1, 0, 0, 1]
    df = spark.createDataFrame([(i, lab) for i, lab in enumerate(labels)], "k long, y int")
    out = folds.stratified_folds(df, "y", ["k"], 3, coarse_key="k").orderBy("k")
    assert [r.fold for r in out.collect()] == [0, 0, 0, 0, 1, 1, 1, 1, 2, 2, 2]


def test_row_positions_split_into_ranges(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(300)], "k long, g int")
    got = row_positions(df, ["g"], ["k"], "k", 300, name="pos", rows_per_range=40)
    for r in got.collect():
        assert r.pos == r.k // 3


def test_grouped_folds_keep_groups_together(spark):
    df = spark.createDataFrame([(p, j) for p in range(40) for j in range(p % 3 + 1)], "player long, j int")
    out = folds.grouped_folds(df, "player", 10).collect()
    per_player = {}
    for r in out:
        per_player.setdefault(r.player, set()).add(r.fold)
    assert all(len(f) == 1 for f in per_player.values())
    assert {next(iter(f)) for f in per_player.values()} == set(range(10))


def test_auc_ties_count_half(spark):
    rows = [(0.4, 1), (0.8, 1), (0.9, 1), (0.1, 0), (0.2, 0), (0.4, 0), (0.6, 0), (0.7, 0)]
    df = spark.createDataFrame(rows, "score double, label int")
    assert round(metrics.auc(df, []).first().auc, 6) == 0.833333


def test_confusion_metrics_and_zero_denominators(spark):
    rows = [(0.4, 1), (0.8, 1), (0.9, 1), (0.1, 0), (0.2, 0), (0.4, 0), (0.6, 0), (0.7, 0)]
    df = spark.createDataFrame(rows, "score double, label int").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int")
    )
    m = metrics.confusion_metrics(df, []).first()
    assert (round(m.precision, 6), round(m.recall, 6), round(m.f1, 6), m.accuracy) == (0.5, 0.666667, 0.571429, 0.625)
    none = metrics.confusion_metrics(df.withColumn("prediction", F.lit(0)), []).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)
    rmse = math.sqrt(1 - m.accuracy)
    assert round(rmse, 6) == 0.612372


def test_row_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1.0, None, 3.0), (None, None, None)], "`1` double, `2` double, `3` double")
    got = [r.m for r in df.select(metrics.row_mean(["1", "2", "3"]).alias("m")).collect()]
    assert got == [2.0, None]


@pytest.mark.parametrize("k", [2, 5])
def test_fold_training_stats_match_direct(spark, k):
    data = [(i % k, float(i * 7 % 11), None if i % 4 == 0 else float(i)) for i in range(40)]
    df = spark.createDataFrame(data, "fold int, `1` double, `2` double")
    stats = {r.fold: r for r in transforms.fold_training_stats(df, ["1", "2"]).collect()}
    for g in range(k):
        train = df.where(F.col("fold") != g)
        direct = train.agg(F.avg("`2`"), F.stddev_pop("`2`"), F.count("`2`")).first()
        assert stats[g].n_1 == direct[2]
        assert abs(stats[g].m_1 - direct[0]) < 1e-9 and abs(stats[g].s_1 - direct[1]) < 1e-9
