"""Table profiling: shape, column types, missing values, quantiles, first and last rows.

Every statistic is computed for all columns together, so the job count does not grow
with the number of columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.operators.selection import values_at_ranks

QUANTILE_PROBS = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)
QUANTILE_NAMES = ("q00", "q05", "q50", "q95", "q99", "q100")
# Rank error allowed for approximate quantiles (share of the column's values).
APPROX_RANK_ERROR = 0.001

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count (repeats included) and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ordinal, name and Spark SQL type name."""
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string")


def is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: rows where it is NULL (or NaN for floating columns)."""
    wide = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, n_missing)")


def long_numeric_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, value)`` for every non-NULL, non-NaN cell of numeric columns."""
    columns = columns or numeric_columns(df)
    stack = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, value)")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _empty_quantile_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in columns], "column_name string")


def exact_quantiles(df: DataFrame, columns: list[str] | None = None, probs=QUANTILE_PROBS) -> DataFrame:
    """Linearly interpolated quantiles of every numeric column, one row per column.

    With the ``n`` values sorted as ``x0..x(n-1)`` and ``h = p (n - 1)``, the result
    is ``x[floor h] + (h - floor h) (x[ceil h] - x[floor h])``; NULL without values.
    The values at those ranks are found without sorting or shuffling the column.
    """
    columns = columns or numeric_columns(df)

    def wanted(n: int) -> set[int]:
        return {rank for p in probs for rank in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}

    def quantile(values: dict[int, float], n: int, p: float) -> float | None:
        if not n:
            return None
        h = p * (n - 1)
        low, high = values[math.floor(h)], values[math.ceil(h)]
        return low if low == high else low + (h - math.floor(h)) * (high - low)

    found = values_at_ranks(df, columns, wanted)
    rows = [(name, *[quantile(*found[name], p) for p in probs]) for name in columns]
    return df.sparkSession.createDataFrame(rows, ", ".join(["column_name string", *[f"{name} double" for name in QUANTILE_NAMES]]))


def approx_quantiles(
    df: DataFrame, columns: list[str] | None = None, probs=QUANTILE_PROBS, rank_error: float = APPROX_RANK_ERROR
) -> DataFrame:
    """Quantiles within ``rank_error`` of the true rank, from a mergeable sketch.

    ``percentile_approx`` returns values that occur in the column; its accuracy
    parameter bounds the rank error by ``1 / accuracy``. The extremes are the exact
    minimum and maximum.
    """
    columns = columns or numeric_columns(df)
    accuracy = int(round(1.0 / rank_error)) * 10
    long = long_numeric_values(df, columns)
    inner = [p for p in probs if 0.0 < p < 1.0]
    agg = long.groupBy("column_name").agg(
        F.min("value").alias("_min"),
        F.max("value").alias("_max"),
        F.percentile_approx("value", list(inner), accuracy).alias("_approx"),
    )
    cols = []
    k = 0
    for p, name in zip(probs, QUANTILE_NAMES):
        if p == 0.0:
            cols.append(F.col("_min").alias(name))
        elif p == 1.0:
            cols.append(F.col("_max").alias(name))
        else:
            cols.append(F.element_at("_approx", k + 1).alias(name))
            k += 1
    wide = agg.select("column_name", *cols)
    result = _empty_quantile_rows(df, columns).join(wide, "column_name", "left")
    return result.select("column_name", *QUANTILE_NAMES)


def sort_keys(df: DataFrame, first: list[str]) -> list[str]:
    """``first`` followed by every other column in table order."""
    return [*first, *[c for c in df.columns if c not in first]]


def head_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ascending ``order_by`` (NULLs first), numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-n per partition and a merge of the
    partial top-n lists, so no full sort happens.
    """
    top = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return top.select(F.row_number().over(w).cast("int").alias("row_no"), *df.columns)


def tail_rows(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """Last ``n`` rows in ascending ``order_by`` (NULLs first), numbered 1..n in that order."""
    bottom = df.orderBy(*[F.col(c).desc_nulls_last() for c in order_by]).limit(n)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return bottom.select(F.row_number().over(w).cast("int").alias("row_no"), *df.columns)
