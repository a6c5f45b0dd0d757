"""Delimited text scans: ratings and verdict exports as `;`-separated files with a header.

Files are read with Spark's CSV source (a byte-order mark and CRLF line ends are
handled by the reader), every column as text, then columns are picked by header
name and cast, so a file whose columns come in another order reads the same. With
``strict=True`` a value that does not parse fails the job; otherwise it becomes
NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentscope.sources.tables import RATINGS_SCHEMA, VERDICTS_SCHEMA

# Column layout of the delimited exports: ratings without submission time, verdicts
# without decision time.
RATINGS_CSV_SCHEMA = T.StructType([f for f in RATINGS_SCHEMA.fields if f.name != "submitted_at"])
VERDICTS_CSV_SCHEMA = T.StructType([f for f in VERDICTS_SCHEMA.fields if f.name != "decided_at"])


def read_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", strict: bool = True
) -> DataFrame:
    """Read delimited files with a header into ``schema``'s columns, by name.

    All files of a folder must order their columns alike; reading fails otherwise.
    """
    raw = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")

    def typed(field: T.StructField):
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return text
        return text.cast(field.dataType) if strict else text.try_cast(field.dataType)

    return raw.select(*[typed(f).alias(f.name) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write ``df`` as delimited files with a header, keeping spaces around values."""
    (
        df.write.option("header", True)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("errorifexists")
        .csv(path)
    )


def read_ratings_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Ratings export: the eight rating columns, any column order."""
    return read_delimited(spark, path, RATINGS_CSV_SCHEMA, strict=strict)


def read_verdicts_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Verdicts export: the four ids and the label, any column order."""
    return read_delimited(spark, path, VERDICTS_CSV_SCHEMA, strict=strict)
