"""Feature jobs: validated inputs, labelled ratings and the wide feature table.

Each function takes a session and the folder holding the input tables and returns
a DataFrame. Jobs whose purpose is to produce a table write it to the session's
store (see ``talentscope.sources.store``) and return the written table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import cleaning, features
from talentscope.operators.transforms import q
from talentscope.sources import tables
from talentscope.sources.store import Store

# ---- lazy building blocks (no writes) --------------------------------------------


def clean_ratings_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_ratings(tables.ratings(spark, tables_dir))


def current_verdicts_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.current_verdicts(tables.verdicts(spark, tables_dir))


def labelled_ratings_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.attach_labels(
        clean_ratings_df(spark, tables_dir), current_verdicts_df(spark, tables_dir)
    )


def outfield_ratings_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.outfield(labelled_ratings_df(spark, tables_dir))


def feature_table_df(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.feature_table(outfield_ratings_df(spark, tables_dir))


# ---- jobs that write their tables -------------------------------------------------


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the validated ratings and their quarantine; return the validated ratings."""
    store = Store.for_session(spark, tables_dir)
    raw = tables.ratings(spark, tables_dir)
    store.write_table(cleaning.rating_rejects(raw), "rating_rejects")
    return store.write_table(cleaning.clean_ratings(raw), "clean_ratings")


def rating_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings rows removed by validation, each with its reason."""
    return cleaning.rating_rejects(tables.ratings(spark, tables_dir))


def current_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge verdict deliveries into the current-verdict table by key.

    The stored table and the new deliveries are resolved together by the same
    latest-decision-wins rule, so a rerun on the same input changes nothing and a
    late, older revision never replaces a newer stored one. Invalid rows go to the
    verdict quarantine.
    """
    store = Store.for_session(spark, tables_dir)
    raw_verdicts = tables.verdicts(spark, tables_dir)
    raw_ratings = tables.ratings(spark, tables_dir)
    incoming = raw_verdicts
    if store.has_table("current_verdicts"):
        incoming = incoming.unionByName(store.read_table("current_verdicts"))
    store.write_table(cleaning.verdict_rejects(raw_verdicts, raw_ratings), "verdict_rejects")
    return store.write_table(cleaning.current_verdicts(incoming), "current_verdicts")


def verdict_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict rows that cannot be used, with the reason."""
    return cleaning.verdict_rejects(
        tables.verdicts(spark, tables_dir), tables.ratings(spark, tables_dir)
    )


def labelled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean rating with its scout's current verdict, or NULL."""
    return labelled_ratings_df(spark, tables_dir)


def outfield_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled ratings without goalkeepers and without ``below_average``."""
    return outfield_ratings_df(spark, tables_dir)


def write_feature_table(spark: SparkSession, tables_dir: str, store: Store | None = None) -> DataFrame:
    """Run the whole feature job and return the written wide table.

    Validated ratings and current verdicts are written first: they are products in
    their own right, and reading them back cuts the lineage of the wide table. The
    attribute column list is stored beside the table so scoring can rebuild the
    same layout. Verdicts are joined once: the table is pivoted over all attributes, and
    those without a usable score are left out afterwards.
    """
    store = store or Store.for_session(spark, tables_dir)
    raw_ratings = tables.ratings(spark, tables_dir)
    clean = store.write_table(cleaning.clean_ratings(raw_ratings), "clean_ratings")
    current = store.write_table(
        cleaning.current_verdicts(tables.verdicts(spark, tables_dir)), "current_verdicts"
    )
    labelled = features.outfield(features.attach_labels(clean, current))
    every = features.feature_table(labelled, features.attribute_ids(clean)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        names = features.attribute_columns(every)
        filled = every.agg(F.count(F.lit(1)), *[F.count(q(name)) for name in names]).first()[1:]
        attrs = [int(name) for name, n_cells in zip(names, filled, strict=True) if n_cells]
        wide = store.write_table(every.select(*features.WIDE_KEYS, *[q(str(a)) for a in attrs]), "feature_table")
    finally:
        every.unpersist()
    store.write_table(
        spark.createDataFrame([(i, a) for i, a in enumerate(attrs)], "ordinal int, attribute_id int"),
        "feature_columns",
    )
    return wide


def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole feature job: clean, label, filter, pivot and write the wide table."""
    return write_feature_table(spark, tables_dir)


def stored_feature_columns(store: Store) -> list[str]:
    """The attribute column names stored with the last written feature table."""
    rows = store.read_table("feature_columns").orderBy("ordinal").collect()
    return [str(r.attribute_id) for r in rows]


def attribute_means_by_position_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score of each attribute by position and verdict."""
    rows = outfield_ratings_df(spark, tables_dir).where(
        F.col("position_id").isNotNull()
        & F.col("potential_label").isNotNull()
        & F.col("attribute_value").isNotNull()
    )
    return rows.groupBy("position_id", "potential_label", "attribute_id").agg(
        F.avg("attribute_value").alias("mean_value"), F.count(F.lit(1)).alias("n_values")
    )
