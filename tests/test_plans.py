"""Physical-plan checks: the relational jobs stay in the JVM, prune columns at the
Parquet scan and push filters into it. Exact quantiles and correlations are not among
them: they add up small NumPy tables, one per task."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import tables_dir

from talentscope.operators import cleaning
from talentscope.plans import analysis, features, profiling, reports
from talentscope.sources import tables

SCALE = "sf0.001"

RELATIONAL = [
    features.labelled_ratings,
    features.outfield_ratings,
    features.rating_rejects,
    features.verdict_rejects,
    profiling.null_counts,
    reports.match_coverage,
    reports.late_submissions,
    reports.filter_funnel,
    analysis.stratified_folds,
    analysis.mean_score_auc,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", RELATIONAL, ids=[j.__name__ for j in RELATIONAL])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, tables_dir(SCALE)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(reports.late_submissions(spark, tables_dir(SCALE)))
    ratings_scans = [line for line in plan.splitlines() if "ratings.parquet" in line]
    assert ratings_scans
    for line in ratings_scans:
        schema = line.split("ReadSchema: ")[1]
        assert "match_id" in schema and "submitted_at" in schema
        assert "attribute_value" not in schema and "player_id" not in schema


NOW = dt.datetime(2026, 1, 1)


def test_cleaning_keeps_the_rows_of_an_analysis_together(spark):
    ratings = spark.createDataFrame([(1, 1, 1, 1, 2, 1, 10, 50.0, NOW)], tables.RATINGS_SCHEMA)
    exchanges = [line for line in _plan(cleaning.clean_ratings(ratings)).splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "attribute_id" not in exchanges[0]


def test_attributes_without_a_labelled_score_get_no_column(spark, tmp_path):
    ratings = [(1, 1, 1, 1, 2, 1, 10, 50.0, NOW), (1, 1, 1, 1, 2, 1, 11, None, NOW), (2, 1, 1, 2, 2, 2, 12, 60.0, NOW)]
    spark.createDataFrame(ratings, tables.RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    spark.createDataFrame([(1, 1, 1, 1, "average", NOW)], tables.VERDICTS_SCHEMA).write.parquet(f"{tmp_path}/verdicts.parquet")
    wide = features.build_feature_table(spark, str(tmp_path))
    assert [row.asDict() for row in wide.collect()] == [{"player_id": 1, "position_id": 2, "potential_label": "average", "10": 50.0}]
