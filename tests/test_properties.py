"""Jobs whose result is not fixed exactly are checked against the promises they make."""

from __future__ import annotations

from conftest import duck_for, tables_dir

from talentscope.plans import analysis, modelling, profiling

SCALE = "sf0.001"
NUMERIC = [
    "task_response_id",
    "match_id",
    "evaluator_id",
    "player_id",
    "position_id",
    "analysis_id",
    "attribute_id",
    "attribute_value",
]


def test_column_types_in_table_order(spark):
    got = [tuple(r) for r in profiling.column_types(spark, tables_dir(SCALE)).orderBy("ordinal").collect()]
    assert got == [
        (1, "task_response_id", "bigint"),
        (2, "match_id", "bigint"),
        (3, "evaluator_id", "bigint"),
        (4, "player_id", "bigint"),
        (5, "position_id", "int"),
        (6, "analysis_id", "bigint"),
        (7, "attribute_id", "int"),
        (8, "attribute_value", "double"),
        (9, "submitted_at", "timestamp"),
    ]


def test_approximate_quantiles_within_rank_error(spark):
    result = {r.column_name: r for r in profiling.approx_column_quantiles(spark, tables_dir(SCALE)).collect()}
    duck = duck_for(SCALE)
    for column in NUMERIC:
        values = [
            v
            for (v,) in duck.sql(
                f"SELECT CAST({column} AS DOUBLE) FROM ratings WHERE {column} IS NOT NULL AND NOT isnan(CAST({column} AS DOUBLE))"
            ).fetchall()
        ]
        n = len(values)
        row = result[column]
        assert row.q00 == min(values) and row.q100 == max(values)
        for name, p in [("q05", 0.05), ("q50", 0.5), ("q95", 0.95), ("q99", 0.99)]:
            v = row[name]
            assert v in values
            below = sum(1 for x in values if x < v) / n
            at_most = sum(1 for x in values if x <= v) / n
            assert below <= p + 0.001 and at_most >= p - 0.001, (column, name)


def test_approximate_knn_scores_every_row(spark):
    preds = modelling.approx_knn_predictions(spark, tables_dir(SCALE))
    folds = analysis.stratified_folds(spark, tables_dir(SCALE))
    assert preds.count() == folds.count()
    keys = ["player_id", "position_id", "potential_label", "fold"]
    assert preds.select(*keys).exceptAll(folds.select(*keys)).count() == 0
    assert all(0.0 <= r.score <= 1.0 for r in preds.collect())
