"""Values at given ranks, and correlations from partial sums, against NumPy."""

from __future__ import annotations

import numpy as np

from talentscope.operators import profiling, selection, statistics


def test_values_at_every_rank_equal_sorting(spark):
    rng = np.random.default_rng(5)
    close = [1.0 + i * 2.0**-52 for i in range(40)]  # neighbours that differ in the last bits only
    columns = {
        "mixed": [*rng.normal(0, 1e6, 150).tolist(), *close, *[3.0] * 50, -0.0, 0.0, 5e-324, -5e-324, 1e308, float("-inf"), float("inf"), None, float("nan")],
        "ids": [float(v) for v in rng.integers(4 * 10**10, 5 * 10**10, 249)],
        "same": [7.0] * 249,
        "empty": [None] * 249,
    }
    rows = list(zip(*columns.values(), strict=True))
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in columns)).repartition(5)
    found = selection.values_at_ranks(df, list(columns), range)
    for name, cells in columns.items():
        expected = sorted(v for v in cells if v is not None and not np.isnan(v))
        values, n = found[name]
        assert n == len(expected)
        assert [values[rank] for rank in range(n)] == expected


def test_quantiles_of_an_empty_table_are_null(spark):
    df = spark.createDataFrame([], "a long, b double")
    rows = sorted(tuple(r) for r in profiling.exact_quantiles(df).collect())
    assert rows == [("a", *[None] * 6), ("b", *[None] * 6)]


def test_correlations_use_the_rows_where_both_cells_are_set(spark):
    rng = np.random.default_rng(8)
    cells = rng.normal(50, 10, (300, 4))
    cells[:, 1] += cells[:, 0]
    cells[rng.random(cells.shape) < 0.3] = np.nan
    cells[:, 3] = np.where(np.isnan(cells[:, 2]), cells[:, 3], 4.0)  # constant wherever column 2 is set
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in cells]
    df = spark.createDataFrame(rows, "`1` double, `2` double, `3` double, `4` double").repartition(7)
    for a, b, corr in statistics.correlation_matrix(df, ["1", "2", "3", "4"]).collect():
        both = cells[~np.isnan(cells[:, [a - 1, b - 1]]).any(axis=1)]
        if {a, b} == {3, 4}:
            assert corr is None
        else:
            assert abs(corr - np.corrcoef(both[:, a - 1], both[:, b - 1])[0, 1]) < 1e-9
