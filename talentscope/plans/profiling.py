"""Profiling jobs over the raw ratings table: what arrived, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import profiling
from talentscope.sources import tables

# Submission order used for the first and last rows: time, then the score key,
# then the remaining columns in table order.
SUBMISSION_ORDER_FIRST = ["submitted_at", "analysis_id", "attribute_id", "attribute_value"]


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.ratings(spark, tables_dir)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count (repeats included) and column count of the raw ratings."""
    return profiling.table_shape(_ratings(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and Spark SQL types of the ratings columns, in table order."""
    return profiling.column_types(_ratings(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per ratings column, NaN scores counted as missing."""
    return profiling.null_counts(_ratings(spark, tables_dir))


def column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quantiles of every numeric ratings column."""
    return profiling.exact_quantiles(_ratings(spark, tables_dir))


def approx_column_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of every numeric ratings column within a 0.001 rank error."""
    return profiling.approx_quantiles(_ratings(spark, tables_dir))


def profile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ratings column: type, shape, missing count and quantiles.

    Missing counts and the row count come from one aggregate over all columns; the
    quantiles of all numeric columns are selected together.
    """
    df = _ratings(spark, tables_dir)
    # One aggregate row: the row count and one missing count per column.
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(profiling.is_missing(df, c)).alias(c) for c in df.columns],
    ).first()
    n_rows = counts["_n_rows"]
    per_column = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), counts[f.name]) for i, f in enumerate(df.schema.fields)],
        "ordinal int, column_name string, data_type string, n_missing long",
    )
    quantiles = profiling.exact_quantiles(df)
    return per_column.join(quantiles, "column_name", "left").select(
        "ordinal",
        "column_name",
        "data_type",
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_missing",
        *profiling.QUANTILE_NAMES,
    )


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five ratings in submission order, numbered from 1."""
    df = _ratings(spark, tables_dir)
    return profiling.head_rows(df, profiling.sort_keys(df, SUBMISSION_ORDER_FIRST), 5)


def tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last five ratings in submission order, in that order, numbered 1..5."""
    df = _ratings(spark, tables_dir)
    return profiling.tail_rows(df, profiling.sort_keys(df, SUBMISSION_ORDER_FIRST), 5)
