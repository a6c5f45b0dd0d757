"""Player profiles and development against their reference SQL, and consensus labels against a direct computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from conftest import  tables_dir
from pyspark.sql import functions as F

from talentscope.operators.consensus import weigh_votes
from talentscope.plans import consensus
from talentscope.plans.features import current_verdicts_df


def _direct(votes: list[tuple[int, int, bool]], rounds: int) -> dict[int, float]:
    """Probabilities by plain loops over all votes."""
    of_item = defaultdict(list)
    for item, judge, yes in votes:
        of_item[item].append((judge, yes))
    p = {item: sum(yes for _, yes in given) / len(given) for item, given in of_item.items()}
    for _ in range(rounds):
        prior = sum(p.values()) / len(p)
        sums = defaultdict(lambda: [1.0, 2.0, 1.0, 2.0])
        for item, judge, yes in votes:
            for place, amount in enumerate([yes * p[item], p[item], yes * (1 - p[item]), 1 - p[item]]):
                sums[judge][place] += amount
        for item, given in of_item.items():
            high, low = math.log(prior), math.log(1 - prior)
            for judge, yes in given:
                hit, alarm = sums[judge][0] / sums[judge][1], sums[judge][2] / sums[judge][3]
                high += math.log(hit if yes else 1 - hit)
                low += math.log(alarm if yes else 1 - alarm)
            p[item] = 1 / (1 + math.exp(min(700, low - high)))
    return p


def test_consensus_equals_a_direct_computation(spark):
    got = {r.player_id: r for r in consensus.consensus_verdicts(spark, tables_dir("sf0.001")).collect()}
    current = current_verdicts_df(spark, tables_dir("sf0.001")).where(F.col("potential_label") != "below_average").collect()
    expected = _direct([(r.player_id, r.evaluator_id, r.potential_label == "highlighted") for r in current], 50)
    assert got.keys() == expected.keys()
    for player, p in expected.items():
        assert abs(got[player].p_highlighted - p) < 1e-8
        assert got[player].consensus_label == ("highlighted" if round(p, 9) > 0.5 else "average")


def test_thousands_of_votes_on_one_item_do_not_underflow(spark):
    votes = [(1, n % 7, n % 3 > 0) for n in range(6000)] + [(item, item % 7, item % 2 > 0) for item in range(2, 40)]
    items, judges = weigh_votes(spark.createDataFrame(votes, "item long, judge long, yes boolean"), "item", "judge", "yes", rounds=4)
    expected = _direct(votes, 4)
    assert judges.count() == 7
    assert all(abs(r.p - expected[r.item]) < 1e-8 for r in items.collect())


@pytest.mark.parametrize("votes", [[], [(1, 1, False), (2, 1, False)]])
def test_no_votes_and_votes_that_all_agree(spark, votes):
    items, _ = weigh_votes(spark.createDataFrame(votes, "item long, judge long, yes boolean"), "item", "judge", "yes", rounds=2)
    assert [r.p for r in items.collect()] == [0.0] * len(votes)
