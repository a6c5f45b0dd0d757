"""Settle players' conflicting verdicts into one label each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import features
from talentscope.operators.consensus import weigh_votes
from talentscope.plans.features import current_verdicts_df
from talentscope.sources.store import Store


def consensus_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return each player's consensus label, weighing scouts by how reliable they prove.

    Average and highlighted verdicts count as votes. The scouts' final rates of hits and false alarms are
    written beside the labels, as the table scout_reliability.
    """
    store = Store.for_session(spark, tables_dir)
    store.checkpoint_dir()
    votes = current_verdicts_df(spark, tables_dir).where(F.col("potential_label").isin(features.POSITIVE_LABEL, features.NEGATIVE_LABEL))
    votes = votes.withColumn("highlighted", F.col("potential_label") == features.POSITIVE_LABEL)
    players, scouts = weigh_votes(votes, "player_id", "evaluator_id", "highlighted")
    store.write_table(scouts, "scout_reliability")
    label = F.when(F.round("p", 9) > 0.5, F.lit(features.POSITIVE_LABEL)).otherwise(F.lit(features.NEGATIVE_LABEL))
    settled = players.select(
        "player_id", "n_votes", F.col("n_positive").alias("n_highlighted"), F.col("p").alias("p_highlighted"), label.alias("consensus_label")
    )
    return store.write_table(settled, "consensus_verdicts")
