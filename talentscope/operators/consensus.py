"""One label per item from votes of judges of unknown reliability, by expectation maximisation.

An item's probability of being positive and each judge's rates of hits and false alarms determine
each other, so both are updated in turn. An item's votes are added up as log odds, which neither
underflow nor lose digits with thousands of votes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 50


def weigh_votes(votes: DataFrame, item: str, judge: str, positive: str, rounds: int = ROUNDS) -> tuple[DataFrame, DataFrame]:
    """Items with n_votes, n_positive and p, and judges with hit and false_alarm, after a number of rounds.

    positive is a boolean column that is never null. Items start at their share of positive votes. Without
    votes both tables are empty. The session needs a checkpoint folder, where each round's state is kept.
    """
    given = votes.groupBy(item, judge).agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("yes")).checkpoint()
    totals = given.groupBy(item).agg(F.sum("n").alias("n_votes"), F.sum("yes").alias("n_positive")).checkpoint()
    items = totals.select(item, (F.col("n_positive") / F.col("n_votes")).alias("p"))
    p, n, yes = F.col("p"), F.col("n"), F.col("yes")
    judges = None
    for _ in range(rounds):
        prior = items.agg(F.avg("p")).first()[0]
        judges = given.join(items, item).groupBy(judge).agg(
            ((1 + F.sum(yes * p)) / (2 + F.sum(n * p))).alias("hit"),
            ((1 + F.sum(yes * (1 - p))) / (2 + F.sum(n * (1 - p)))).alias("false_alarm"),
        ).checkpoint()
        told = yes * F.log(F.col("hit") / F.col("false_alarm")) + (n - yes) * F.log((1 - F.col("hit")) / (1 - F.col("false_alarm")))
        if prior is not None and 0 < prior < 1:
            odds = F.sum(told) + math.log(prior / (1 - prior))
            now = 1 / (1 + F.exp(-odds))
        else:  # all items are alike already, and no vote can change that
            now = F.lit(prior).cast("double")
        items = given.join(judges, judge).groupBy(item).agg(now.alias("p")).checkpoint()
    return totals.join(items, item), judges
