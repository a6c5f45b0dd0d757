"""Validation of the raw ratings and verdict deliveries.

Ratings arrive with exact repeats, corrections (the same analysis and attribute
scored again later), NaN and impossible scores. Verdicts arrive with spelling
variants, revisions, unknown labels and orphans. These operators resolve both into
one current row per key, and put every removed row in a reject table with its
reason so that nothing vanishes silently.

Resolution is an aggregate of ``max(struct(order keys..., payload...))`` per key, with
one hash-partitioned shuffle. Verdicts collapse before they cross the network; ratings,
of which few are repeated, cross it as plain rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.functions import canonical_label, in_score_range, is_valid_label, nan_to_null
from talentscope.sources.tables import RATING_KEYS, RATINGS_SCHEMA, VERDICTS_SCHEMA

RATING_COLUMNS = [f.name for f in RATINGS_SCHEMA.fields]
VERDICT_COLUMNS = [f.name for f in VERDICTS_SCHEMA.fields]
SCORE_KEY = ["analysis_id", "attribute_id"]

# Order in which competing rows of one (analysis, attribute) are ranked: latest
# submission first, then the larger score (NULL lowest), then the remaining columns
# so the choice is deterministic even for rows that differ only elsewhere.
RATING_PRECEDENCE = [
    "submitted_at",
    "attribute_value",
    "task_response_id",
    "match_id",
    "evaluator_id",
    "player_id",
    "position_id",
]


def normalise_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings columns in table order, with NaN scores turned into NULL."""
    return ratings.select(
        *[
            nan_to_null("attribute_value").alias(c) if c == "attribute_value" else F.col(c)
            for c in RATING_COLUMNS
        ]
    )


def _score_allowed():
    return F.col("attribute_value").isNull() | in_score_range("attribute_value")


def allowed_ratings(ratings: DataFrame) -> DataFrame:
    """Normalised ratings without impossible scores."""
    return normalise_ratings(ratings).filter(_score_allowed())


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One current score per (analysis_id, attribute_id).

    NaN counts as NULL, exact repeats collapse, scores outside [1, 100] are dropped
    (NULL scores are kept), and the latest ``submitted_at`` wins with ties going to
    the larger score.
    """
    # Dealt by analysis alone, its rows stay side by side. They share all other ids, so they pack
    # into a fraction of the bytes, here and wherever the result is written or shuffled again.
    best = allowed_ratings(ratings).repartition("analysis_id").groupBy(*SCORE_KEY).agg(
        F.max(F.struct(*[F.col(c) for c in RATING_PRECEDENCE])).alias("best")
    )
    return best.select(
        *[F.col(c) if c in SCORE_KEY else F.col(f"best.{c}").alias(c) for c in RATING_COLUMNS]
    )


def rating_rejects(ratings: DataFrame) -> DataFrame:
    """Every input row that ``clean_ratings`` removes, with the reason.

    ``repeat`` for each extra copy of an exact repeated row, else ``out_of_range``,
    else ``superseded`` for an in-range row that lost to another row of its analysis
    and attribute. Kept rows plus rejected rows equal the input row count.
    """
    rows = normalise_ratings(ratings)
    # Partition once by the score key: the grouping on all columns and the window on
    # the key below both reuse this distribution, so there is a single exchange.
    copies = (
        rows.repartition(*[F.col(c) for c in SCORE_KEY])
        .groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
    )
    allowed = _score_allowed()
    ranking = F.struct(*[F.col(c) for c in RATING_PRECEDENCE])
    ranked = copies.withColumn(
        "winner", F.max(F.when(allowed, ranking)).over(Window.partitionBy(*SCORE_KEY))
    )
    reason = (
        F.when(~allowed, F.lit("out_of_range"))
        .when(~ranking.eqNullSafe(F.col("winner")), F.lit("superseded"))
    )
    reasons = F.concat(
        F.array_repeat(F.lit("repeat"), (F.col("n_copies") - 1).cast("int")),
        F.when(reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>")),
    )
    return ranked.select(*RATING_COLUMNS, F.explode(reasons).alias("reason"))


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """One current verdict per (task, match, scout, player).

    Labels are made canonical; NULL and unknown labels are ignored. The latest
    ``decided_at`` wins, and at equal times the alphabetically last label.
    """
    valid = verdicts.select(
        *RATING_KEYS, canonical_label("potential_label").alias("potential_label"), "decided_at"
    ).filter(is_valid_label("potential_label"))
    best = valid.groupBy(*RATING_KEYS).agg(
        F.max(F.struct("decided_at", "potential_label")).alias("best")
    )
    return best.select(
        *RATING_KEYS,
        F.col("best.potential_label").alias("potential_label"),
        F.col("best.decided_at").alias("decided_at"),
    )


def verdict_rejects(verdicts: DataFrame, ratings: DataFrame) -> DataFrame:
    """Verdict rows that cannot be used, each with its reason.

    ``missing_label`` (NULL or only spaces), else ``unknown_label`` (not a known
    verdict after canonicalising), else ``orphan`` (no rating has the same four ids).
    Repeated input rows give repeated output rows.
    """
    v = verdicts.select(*VERDICT_COLUMNS)
    missing = F.col("potential_label").isNull() | (F.trim("potential_label") == F.lit(""))
    invalid = v.filter(missing | ~is_valid_label("potential_label")).withColumn(
        "reason", F.when(missing, F.lit("missing_label")).otherwise(F.lit("unknown_label"))
    )
    rated = ratings.select(*RATING_KEYS).distinct()
    orphans = (
        v.filter(~missing & is_valid_label("potential_label"))
        .join(rated, RATING_KEYS, "left_anti")
        .withColumn("reason", F.lit("orphan"))
    )
    return invalid.unionByName(orphans).select(*VERDICT_COLUMNS, "reason")
