"""Incremental refresh of the wide feature table.

When new ratings and verdicts arrive, only players they touch can change: players
of the new ratings, players of the new verdicts, and players of older ratings that
a new rating corrects (same analysis and attribute). Those players' rows are
recomputed from every rating and verdict that concerns them. The table is stored in
buckets by player, and only buckets with touched players are written again; they become
current together, once fully written.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import cleaning, features
from talentscope.operators.transforms import q
from talentscope.sources import tables
from talentscope.sources.store import Store, bucket_of

# The refresh demonstrated on the given tables: everything before this instant
# forms the initial table, everything from it on arrives as new rows.
DEFAULT_CUTOFF = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)
TABLE = "incremental_feature_table"


def build(ratings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The wide table from raw ratings and verdict deliveries."""
    labelled = features.attach_labels(cleaning.clean_ratings(ratings), cleaning.current_verdicts(verdicts))
    return features.feature_table(features.outfield(labelled))


def touched_players(all_ratings: DataFrame, new_ratings: DataFrame, new_verdicts: DataFrame) -> DataFrame:
    """Players whose wide rows may change because of the new rows."""
    corrected = all_ratings.join(
        new_ratings.select(*cleaning.SCORE_KEY).distinct(), cleaning.SCORE_KEY, "left_semi"
    ).select("player_id")
    return (
        new_ratings.select("player_id")
        .unionByName(new_verdicts.select("player_id"))
        .unionByName(corrected)
        .where(F.col("player_id").isNotNull())
        .distinct()
    )


def refresh(
    store: Store,
    all_ratings: DataFrame,
    all_verdicts: DataFrame,
    new_ratings: DataFrame,
    new_verdicts: DataFrame,
    table: str = TABLE,
) -> DataFrame:
    """Merge the recomputed rows of touched players into ``table``; return the new version."""
    players = touched_players(all_ratings, new_ratings, new_verdicts)
    # Every rating sharing a score key with a touched player's rating takes part in
    # resolving that key, so the recomputation sees exactly what a full build sees.
    keys = all_ratings.join(players, "player_id", "left_semi").select(*cleaning.SCORE_KEY).distinct()
    ratings = all_ratings.join(keys, cleaning.SCORE_KEY, "left_semi")
    verdicts = all_verdicts.join(players, "player_id", "left_semi")
    fresh = build(ratings, verdicts).join(players, "player_id", "left_semi")
    touched = {row.bucket for row in players.select(bucket_of(F.col("player_id")).alias("bucket")).distinct().collect()}
    kept = store.read_buckets(table, touched).join(players, "player_id", "left_anti")
    store.write_buckets(_ordered(kept.unionByName(fresh, allowMissingColumns=True)), table, "player_id", touched)
    return read_feature_table(store, table)


def _ordered(wide: DataFrame) -> DataFrame:
    return wide.select(*features.WIDE_KEYS, *[q(a) for a in features.attribute_columns(wide)])


def read_feature_table(store: Store, table: str = TABLE) -> DataFrame:
    """The current rows of a refreshed table, attributes in ascending id."""
    return _ordered(store.read_buckets(table))


def incremental_feature_refresh(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the table from rows before ``cutoff``, then refresh it with the rest."""
    store = Store.for_session(spark, tables_dir)
    ratings = tables.ratings(spark, tables_dir)
    verdicts = tables.verdicts(spark, tables_dir)
    limit = F.lit(cutoff)
    earlier = build(ratings.where(F.col("submitted_at") < limit), verdicts.where(F.col("decided_at") < limit))
    store.write_buckets(earlier, TABLE, "player_id")
    return refresh(
        store,
        ratings,
        verdicts,
        ratings.where(F.col("submitted_at") >= limit),
        verdicts.where(F.col("decided_at") >= limit),
    )
