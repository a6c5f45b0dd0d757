"""Reports over validated ratings, verdicts and the wide feature table.

These are the counts, rates and coverage checks a data team reads before training:
what survives each filter, how labels and positions are distributed, which scouts
are lenient or strict, and which matches are covered or scored late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentscope.functions import round_half_up, safe_ratio
from talentscope.operators import features
from talentscope.plans.features import (
    clean_ratings_df,
    current_verdicts_df,
    feature_table_df,
    labelled_ratings_df,
    outfield_ratings_df,
)
from talentscope.sources import tables

# A score reaching the platform more than this long after kick-off is late.
LATE_AFTER_HOURS = 72


def position_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings per playing position."""
    return (
        clean_ratings_df(spark, tables_dir)
        .where(F.col("position_id").isNotNull())
        .groupBy("position_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _labelled_outfield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outfield_ratings_df(spark, tables_dir).where(F.col("potential_label").isNotNull())


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-ready ratings per verdict."""
    return _labelled_outfield(spark, tables_dir).groupBy("potential_label").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and percentage (one decimal, halves away from zero) of each verdict."""
    counts = label_counts(spark, tables_dir)
    # One row per verdict, so the total over all rows is a window over three rows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "potential_label",
        "n_rows",
        round_half_up(F.lit(100.0) * F.col("n_rows") / total, 1).alias("percent"),
    )


def mean_score_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-NULL scores per verdict, with how many there are."""
    return _labelled_outfield(spark, tables_dir).groupBy("potential_label").agg(
        F.avg("attribute_value").alias("mean_value"),
        F.count("attribute_value").alias("n_values"),
    )


def position_label_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows per position and verdict, with the highlighted share."""
    wide = feature_table_df(spark, tables_dir)
    counts = wide.groupBy("position_id").agg(
        F.count_if(F.col("potential_label") == features.NEGATIVE_LABEL).alias("n_average"),
        F.count_if(F.col("potential_label") == features.POSITIVE_LABEL).alias("n_highlighted"),
    )
    return counts.withColumn(
        "highlighted_share",
        safe_ratio("n_highlighted", F.col("n_average") + F.col("n_highlighted")),
    )


def evaluator_label_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each scout gives each verdict."""
    current = current_verdicts_df(spark, tables_dir)
    counts = current.groupBy("evaluator_id").agg(
        F.count(F.lit(1)).alias("n_verdicts"),
        F.count_if(F.col("potential_label") == features.POSITIVE_LABEL).alias("n_highlighted"),
        F.count_if(F.col("potential_label") == features.RARE_LABEL).alias("n_below_average"),
    )
    return counts.withColumn("highlighted_share", safe_ratio("n_highlighted", "n_verdicts"))


def evaluator_score_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scout's mean score against the mean over all scouts' scores."""
    scored = clean_ratings_df(spark, tables_dir).where(F.col("attribute_value").isNotNull())
    per_scout = scored.groupBy("evaluator_id").agg(
        F.count(F.lit(1)).alias("n_values"), F.avg("attribute_value").alias("mean_value")
    )
    # The overall mean is one number, so it travels to the driver as a literal.
    overall = scored.agg(F.avg("attribute_value")).first()[0]
    return per_scout.withColumn("bias", F.col("mean_value") - F.lit(overall).cast("double"))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose wide rows carry more than one verdict."""
    wide = feature_table_df(spark, tables_dir)
    per_player = wide.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sort_array(F.collect_set("potential_label")).alias("labels"),
    )
    return per_player.where(F.size("labels") > 1)


def _distinct_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match; repeated rows of a match are identical copies."""
    return tables.matches(spark, tables_dir).groupBy("match_id").agg(
        F.max("competition").alias("competition"), F.max("kickoff_at").alias("kickoff_at")
    )


def match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match: distinct scouts and players and the number of clean scores."""
    per_match = clean_ratings_df(spark, tables_dir).groupBy("match_id").agg(
        F.count_distinct("evaluator_id").alias("n_evaluators"),
        F.count_distinct("player_id").alias("n_players"),
        F.count(F.lit(1)).alias("n_scores"),
    )
    return _distinct_matches(spark, tables_dir).join(per_match, "match_id", "left").select(
        "match_id",
        "competition",
        "kickoff_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_evaluators", "n_players", "n_scores")],
    )


def late_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match with a kick-off time: scores, late scores and the largest delay in hours."""
    kickoffs = _distinct_matches(spark, tables_dir).where(F.col("kickoff_at").isNotNull())
    raw = tables.ratings(spark, tables_dir).select("match_id", "submitted_at")
    delay_hours = (F.unix_micros("submitted_at") - F.unix_micros("kickoff_at")) / F.lit(3_600_000_000.0)
    return (
        raw.join(kickoffs.select("match_id", "kickoff_at"), "match_id")
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("n_scores"),
            F.count_if(delay_hours > F.lit(float(LATE_AFTER_HOURS))).alias("n_late"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
    )


def unmatched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assessments with scores but no usable verdict."""
    unlabelled = labelled_ratings_df(spark, tables_dir).where(F.col("potential_label").isNull())
    return unlabelled.groupBy(*tables.RATING_KEYS).agg(
        F.count(F.lit(1)).alias("n_scores"), F.count_distinct("analysis_id").alias("n_analyses")
    )


def filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the feature build; one lazily unioned plan."""
    raw = tables.ratings(spark, tables_dir)
    labelled = labelled_ratings_df(spark, tables_dir)
    wide = feature_table_df(spark, tables_dir)
    has_label = F.col("potential_label").isNotNull()
    not_keeper = ~F.col("position_id").eqNullSafe(F.lit(features.GOALKEEPER))
    not_rare = ~F.col("potential_label").eqNullSafe(F.lit(features.RARE_LABEL))
    stage_counts = labelled.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(has_label).alias("labelled"),
        F.count_if(has_label & not_keeper).alias("no_goalkeepers"),
        F.count_if(has_label & not_keeper & not_rare).alias("no_below_average"),
    ).selectExpr(
        "stack(4, 2, 'clean', clean, 3, 'labelled', labelled, 4, 'no_goalkeepers', no_goalkeepers,"
        " 5, 'no_below_average', no_below_average) AS (stage_no, stage, n_rows)"
    )
    first = raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(1).alias("stage_no"), F.lit("raw").alias("stage"), "n_rows"
    )
    last = wide.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(6).alias("stage_no"), F.lit("wide").alias("stage"), "n_rows"
    )
    return first.unionByName(stage_counts).unionByName(last).select(
        F.col("stage_no").cast("int"), "stage", F.col("n_rows").cast("long")
    )


def attribute_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled and missing cells per attribute column of the wide table."""
    wide = feature_table_df(spark, tables_dir)
    attrs = features.attribute_columns(wide)
    counts = wide.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{a}`")).alias(f"f{a}") for a in attrs]
    )
    stack = ", ".join(f"{a}, f{a}, _rows - f{a}" for a in attrs)
    return counts.selectExpr(f"stack({len(attrs)}, {stack}) AS (attribute_id, n_filled, n_missing)").select(
        F.col("attribute_id").cast("int"), F.col("n_filled").cast("long"), F.col("n_missing").cast("long")
    )



def scout_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and player assessed by several scouts: how often two of them agree.

    ``agreement`` is the share of scout pairs giving the same verdict, computed from
    per-label counts (sum of n_l (n_l - 1) over n (n - 1)), so no pair is formed.
    """
    current = current_verdicts_df(spark, tables_dir)
    per_label = current.groupBy("match_id", "player_id", "potential_label").agg(
        F.count(F.lit(1)).alias("n_label")
    )
    per_player = per_label.groupBy("match_id", "player_id").agg(
        F.sum("n_label").alias("n_scouts"),
        F.count(F.lit(1)).alias("n_labels"),
        F.sum(F.col("n_label") * (F.col("n_label") - 1)).alias("_same"),
    )
    return per_player.where(F.col("n_scouts") > 1).select(
        "match_id",
        "player_id",
        F.col("n_scouts").cast("long"),
        F.col("n_labels").cast("long"),
        (F.col("_same") / (F.col("n_scouts") * (F.col("n_scouts") - 1))).cast("double").alias("agreement"),
    )


def attribute_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean clean score per attribute, to spot scale drift over time."""
    scored = clean_ratings_df(spark, tables_dir).where(F.col("attribute_value").isNotNull())
    return scored.groupBy(
        F.date_trunc("month", "submitted_at").alias("month"), "attribute_id"
    ).agg(F.count(F.lit(1)).alias("n_values"), F.avg("attribute_value").alias("mean_value"))


def verdict_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scout: hours from kick-off to the current verdict (median within 1%, and max)."""
    kickoffs = _distinct_matches(spark, tables_dir).where(F.col("kickoff_at").isNotNull())
    hours = (F.unix_micros("decided_at") - F.unix_micros("kickoff_at")) / F.lit(3_600_000_000.0)
    return (
        current_verdicts_df(spark, tables_dir)
        .join(kickoffs.select("match_id", "kickoff_at"), "match_id")
        .groupBy("evaluator_id")
        .agg(
            F.count(F.lit(1)).alias("n_verdicts"),
            F.percentile_approx(hours, 0.5, 100).alias("median_hours"),
            F.max(hours).alias("max_hours"),
        )
    )
