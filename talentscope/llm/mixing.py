"""Mixing sources to target weights.

Every source is a permuted sequence of documents, cut into blocks. Its target says how many of
its blocks the mix holds, and how often; the last block is taken in part. A splitting tree deals
these exact block quotas out among the output shards: at each node the left half draws its
blocks from all sources at once, by the multivariate hypergeometric distribution, and the right
half gets the rest. Shards then draw disjoint blocks in a permuted order and shuffle their
documents locally.

All of this is decided on narrow rows, so each text goes through one shuffle only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentscope.llm.storage import stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
#: A large source has about this many blocks for each shard.
BLOCKS_PER_SHARD = 8
WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights: list[float], total: float) -> list[float]:
    """Share `total` by weight; no source gets more than MOST_REPEATS times its size.

    What a source can't take is shared again among the others, by weight.
    """
    out = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), total
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if level * weights[i] >= MOST_REPEATS * sizes[i]]
        for i in full or open_:
            out[i] = float(MOST_REPEATS * sizes[i]) if full else level * weights[i]
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return out


def split_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source for each shard (shards x sources), drawn down a binary tree."""
    draw = np.random.default_rng(seed)

    def split(quota: np.ndarray, leaves: int) -> list[np.ndarray]:
        if leaves == 1:
            return [quota]
        left = leaves // 2
        taken = draw.multivariate_hypergeometric(quota, int(quota.sum()) * left // leaves, method="marginals")
        return split(taken, left) + split(quota - taken, leaves - left)

    return np.array(split(blocks, shards))


@dataclass(frozen=True)
class MixturePlan:
    """What a mix takes.

    sized: doc_id, mix_source, mix_order, mix_block and mix_size (words) of every document.
    sources: mix_source, mix_source_size and mix_target, in words.
    blocks: mix_source, mix_block, mix_shard, mix_rounds (how often all its documents are taken) and
    mix_rest (words that are taken once more from its beginning, where not all are).
    """

    sized: DataFrame
    sources: DataFrame
    blocks: DataFrame


def _places(shards: int, seed: int) -> dict[str, Column]:
    """The source of a document, and its random place and block within it."""
    order = F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))
    return {
        "mix_source": F.coalesce(F.concat(F.lit("="), F.col("row.source").cast("string")), F.lit("")),
        "mix_order": order,
        "mix_block": F.pmod(order, F.lit(BLOCKS_PER_SHARD * shards)).cast("int"),
    }


def _words() -> Column:
    return F.coalesce(F.regexp_count("row.text", F.lit(WORD)), F.lit(0)).cast("long")


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Documents as one column, so that none of theirs is taken for one of the plan's."""
    return docs.select(F.struct("*").alias("row"))


def plan_mixture(docs: DataFrame, shards: int, seed: int = 11) -> MixturePlan:
    """Decide which blocks of each source the mix takes, how often, and in which shard they stand.

    Sources in code point order, null last, weigh WEIGHTS in turn, and share SHARE times all words.
    A null text has no words. Rows that repeat count separately. The driver holds one row per source.
    """
    spark = docs.sparkSession
    placed = _whole_rows(docs).withColumns(_places(shards, seed))
    sized = stored(placed.select("row.doc_id", "mix_source", "mix_order", "mix_block", _words().alias("mix_size"))).rows
    filled = stored(sized.groupBy("mix_source", "mix_block").agg(F.sum("mix_size").alias("words"))).rows
    totals = {row["mix_source"]: row["words"] for row in filled.groupBy("mix_source").agg(F.sum("words").alias("words")).collect()}
    names = sorted(totals, key=lambda name: (name == "", name))
    sizes = [totals[name] for name in names]
    wanted = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))], SHARE * sum(sizes))
    sources = spark.createDataFrame(
        list(zip(names, sizes, wanted, strict=True)), "mix_source string, mix_source_size long, mix_target double"
    )
    before = Window.partitionBy("mix_source").orderBy("mix_block").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.when(F.col("mix_source_size") > 0, F.floor(F.col("mix_target") / F.col("mix_source_size"))).otherwise(0)
    rest = F.col("mix_target") - F.col("mix_rounds") * F.col("mix_source_size") - F.coalesce(F.sum("words").over(before), F.lit(0))
    taken = (
        filled.join(F.broadcast(sources), "mix_source")
        .withColumn("mix_rounds", rounds)
        .withColumn("mix_rest", F.greatest(F.lit(0.0), rest))
        .withColumn("mix_rounds", F.col("mix_rounds") + (F.col("mix_rest") >= F.col("words")).cast("long"))
        .withColumn("mix_rest", F.when(F.col("mix_rest") < F.col("words"), F.col("mix_rest")).otherwise(0.0))
        .where("mix_rounds > 0 or mix_rest > 0")
        .withColumn("rank", F.row_number().over(Window.partitionBy("mix_source").orderBy("mix_block")).cast("long") - 1)
    )
    quotas = {row["mix_source"]: row["count"] for row in taken.groupBy("mix_source").count().collect()}
    dealt = taken.join(shards_of_blocks(docs, quotas, shards, seed), ["mix_source", "rank"])
    return MixturePlan(sized, sources, stored(dealt.select("mix_source", "mix_block", "mix_shard", "mix_rounds", "mix_rest")).rows)


def shards_of_blocks(docs: DataFrame, quotas: dict[str, int], shards: int, seed: int) -> DataFrame:
    """Which shard gets each of a source's taken blocks: mix_source, rank (of the block) and mix_shard."""
    names = sorted(quotas)
    blocks = np.array([quotas[name] for name in names], np.int64)
    ranks = np.cumsum(np.vstack([np.zeros_like(blocks), split_quotas(blocks, shards, seed)]), axis=0) if names else []
    rows = []
    for i, name in enumerate(names):
        n = int(blocks[i])
        step = next(k for k in range(int(n * 0.618) + 1, 2 * n + 2) if math.gcd(k, n) == 1)
        rows += [
            (name, shard, int(ranks[shard][i]), int(ranks[shard + 1][i]) - 1, n, step)
            for shard in range(shards)
            if ranks[shard + 1][i] > ranks[shard][i]
        ]
    drawn = docs.sparkSession.createDataFrame(rows, "mix_source string, mix_shard int, first long, last long, n long, step long")
    return drawn.withColumn("draw", F.explode(F.sequence("first", "last"))).select(
        "mix_source", F.pmod(F.col("draw") * F.col("step"), F.col("n")).alias("rank"), "mix_shard"
    )


def shards_for(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def mix_sources(docs: DataFrame, shards: int | None = None, seed: int = 11) -> DataFrame:
    """The mixed corpus: documents' columns, repeated as the targets ask, one shard per partition.

    A document's repeats stand in one shard. Without a number of shards there are as many as
    shuffle partitions. Columns of docs keep their values whatever their names.
    """
    shards = shards or shards_for(docs)
    return mixed_rows(docs, plan_mixture(docs, shards, seed), shards, seed).select("row.*")


def mixed_rows(docs: DataFrame, plan: MixturePlan, shards: int, seed: int = 11) -> DataFrame:
    """The mixed corpus of planned documents: row (the document), mix_source and mix_order.

    A block's documents stand in a permuted order. Those whose middle lies within the block's rest
    are taken once more than the others.
    """
    within = Window.partitionBy("mix_shard", "mix_source", "mix_block").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, 0)
    copies = F.col("mix_rounds") + ((F.col("mix_rest") > 0) & (F.sum("mix_size").over(within) - F.col("mix_size") / 2 < F.col("mix_rest"))).cast("long")
    return (
        _whole_rows(docs)
        .withColumns(_places(shards, seed))
        .join(plan.blocks, ["mix_source", "mix_block"])
        .repartitionById(shards, "mix_shard")
        .withColumn("mix_size", F.when(F.col("mix_rest") > 0, _words()).otherwise(0))
        .withColumn("mix_copies", copies)
        .where("mix_copies > 0")
        .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
        .sortWithinPartitions("mix_shard", F.xxhash64("mix_order", "mix_copy"))
        .select("row", "mix_source", "mix_order")
    )


def words_taken(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, size, source_size, target (its source's) and taken, the words that the mix holds of it.

    The mix is written and its words are counted. Rows that repeat share what it holds of them.
    """
    docs, shards = docs.select("doc_id", "text", "source"), shards_for(docs)
    plan = plan_mixture(docs, shards)
    same = ["mix_source", "mix_order"]
    held = stored(mixed_rows(docs, plan, shards)).rows
    held = held.withColumn("words", _words()).where("words > 0").groupBy(*same).agg(F.count(F.lit(1)).alias("copies"), F.sum("words").alias("held"))
    alike = Window.partitionBy(*same)
    rows, number = F.count(F.lit(1)).over(alike), F.row_number().over(alike.orderBy("doc_id"))
    share = F.floor(F.col("copies") / F.col("rows")) + (F.col("number") <= F.col("copies") % F.col("rows")).cast("long")
    return (
        plan.sized.withColumns({"rows": rows, "number": number})
        .join(held, same, "left")
        .join(F.broadcast(plan.sources), "mix_source")
        .select(
            F.col("doc_id").cast("long"),
            F.col("mix_size").alias("size"),
            F.col("mix_source_size").alias("source_size"),
            F.col("mix_target").alias("target"),
            F.coalesce(F.col("held") / F.col("copies") * share, F.lit(0)).cast("long").alias("taken"),
        )
    )
