"""Typed readers for the scouting tables.

Every table lives at ``<tables_dir>/<name>.parquet``. Readers select the documented
columns in their documented order, so Catalyst prunes the Parquet scan to exactly
what a query uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATING_KEYS = ["task_response_id", "match_id", "evaluator_id", "player_id"]

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("task_response_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("evaluator_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("position_id", T.IntegerType()),
        T.StructField("analysis_id", T.LongType()),
        T.StructField("attribute_id", T.IntegerType()),
        T.StructField("attribute_value", T.DoubleType()),
        T.StructField("submitted_at", T.TimestampType()),
    ]
)

VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("task_response_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("evaluator_id", T.LongType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("potential_label", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
    ]
)

MATCHES_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("competition", T.StringType()),
        T.StructField("kickoff_at", T.TimestampType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
    ]
)

SCORE_SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

POSITIONS_SCHEMA = T.StructType(
    [
        T.StructField("position_id", T.IntegerType()),
        T.StructField("position_code", T.StringType()),
        T.StructField("position_name", T.StringType()),
    ]
)

ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("attribute_id", T.IntegerType()),
        T.StructField("attribute_name", T.StringType()),
        T.StructField("skill_group", T.StringType()),
        T.StructField("goalkeeper_only", T.BooleanType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS_SCHEMA,
    "verdicts": VERDICTS_SCHEMA,
    "matches": MATCHES_SCHEMA,
    "score_sheets": SCORE_SHEETS_SCHEMA,
    "positions": POSITIONS_SCHEMA,
    "attributes": ATTRIBUTES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its documented columns and types, in documented order."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ratings")


def verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "verdicts")


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches")


def score_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_sheets")
