"""What was known at a given time: scores as they stood before their later corrections.

Each submitted score counts from its submission until another one replaces it. So a score is
an entry that opens and, where it was corrected, closes. Running totals over these entries
give a player's means at any moment, without recomputing the past for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentscope.operators.cleaning import RATING_PRECEDENCE, SCORE_KEY, allowed_ratings
from talentscope.operators.features import GOALKEEPER, NEGATIVE_LABEL, POSITIVE_LABEL
from talentscope.sources.tables import RATING_KEYS


def score_versions(ratings: DataFrame) -> DataFrame:
    """Every score that was current at some time: the ratings columns and replaced_at (null if it still is).

    Of several scores submitted at the same moment only the one that validation prefers counts.
    """
    keyed = allowed_ratings(ratings).repartition(*SCORE_KEY)
    best = keyed.groupBy(*SCORE_KEY, "submitted_at").agg(F.max(F.struct(*RATING_PRECEDENCE[1:])).alias("best"))
    later = Window.partitionBy(*SCORE_KEY).orderBy("submitted_at")
    return best.select(*SCORE_KEY, "submitted_at", "best.*", F.lead("submitted_at").over(later).alias("replaced_at"))


def features_as_decided(ratings: DataFrame, verdicts: DataFrame, attributes: list[int]) -> DataFrame:
    """For each verdict and position it is about, the player's mean score per attribute as known when it was decided.

    verdicts has one row per verdict key. Ratings submitted later, corrections included, change nothing.
    A verdict without a known outfield score of its own gives no row.
    """
    scores = score_versions(ratings).where(
        F.col("attribute_value").isNotNull() & F.col("position_id").isNotNull() & (F.col("position_id") != GOALKEEPER)
    )
    labelled = verdicts.where(F.col("potential_label").isin(POSITIVE_LABEL, NEGATIVE_LABEL))
    known = (F.col("submitted_at") <= F.col("decided_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("decided_at")))
    asked = scores.join(labelled, RATING_KEYS).where(known).select(*RATING_KEYS, "position_id", "potential_label", "decided_at").distinct()

    entry = ["player_id", "position_id", "attribute_id"]
    opened = F.struct(F.col("submitted_at").alias("at"), F.col("attribute_value").alias("points"), F.lit(1).alias("scores"))
    closed = F.struct(F.col("replaced_at").alias("at"), (-F.col("attribute_value")).alias("points"), F.lit(-1).alias("scores"))
    entries = scores.select(*entry, F.explode(F.array(opened, closed)).alias("entry")).select(*entry, "entry.*").where("at is not null")
    timeline = entries.unionByName(asked.withColumn("at", F.col("decided_at")), allowMissingColumns=True)
    so_far = (
        Window.partitionBy("player_id", "position_id")
        .orderBy("at", F.col("decided_at").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def mean(attribute: int):
        own = F.col("attribute_id") == attribute
        count = F.sum(F.when(own, F.col("scores"))).over(so_far)
        return F.when(count > 0, F.sum(F.when(own, F.col("points"))).over(so_far) / count).alias(str(attribute))

    means = timeline.select("*", *[mean(attribute) for attribute in attributes]).where("decided_at is not null")
    return means.select(*RATING_KEYS, "position_id", "potential_label", "decided_at", *[f"`{attribute}`" for attribute in attributes])
