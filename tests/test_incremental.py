"""Refreshing the feature table: equal to a full build, and only touched players' files are written again."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from conftest import rows_of_spark
from pyspark.sql import functions as F

from talentscope.plans import incremental
from talentscope.sources.store import NO_BUCKET, Store, bucket_of
from talentscope.sources.tables import RATINGS_SCHEMA, VERDICTS_SCHEMA

EARLIER, LATER = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _files(store: Store, buckets: set[int]) -> dict[str, int]:
    folders = [Path(path) for bucket, path in store.bucket_paths(incremental.TABLE).items() if bucket in buckets]
    return {str(file): file.stat().st_mtime_ns for folder in folders for file in folder.iterdir()}


def test_only_buckets_of_touched_players_are_rewritten(spark, tmp_path):
    # task, match, scout, player, position, analysis, attribute, score, time: made up for the test.
    old = [(1, 1, 1, player, 2, player, attribute, 50.0 + player, EARLIER) for player in range(40) for attribute in (1, 2)]
    new = [
        (1, 1, 1, 3, 2, 3, 1, 99.0, LATER),  # corrects a score
        (2, 2, 1, 5, 2, 105, 30, 70.0, LATER),  # brings an attribute that the table lacks
        (2, 2, 1, 90, 4, 190, 1, 10.0, LATER),  # a new player
    ]
    old_verdicts = [(1, 1, 1, player, "average", EARLIER) for player in range(40)]
    new_verdicts = [(2, 2, 1, 5, "average", LATER), (2, 2, 1, 90, "highlighted", LATER), (1, 1, 1, 7, "below_average", LATER)]

    def table(rows, schema):
        by_name = {f.name: i for i, f in enumerate(schema.fields)}
        names = ["task_response_id", "match_id", "evaluator_id", "player_id"]
        names += ["position_id", "analysis_id", "attribute_id", "attribute_value", "submitted_at"] if len(schema) == 9 else ["potential_label", "decided_at"]
        assert set(names) == set(by_name)
        return spark.createDataFrame([tuple(row[names.index(f.name)] for f in schema.fields) for row in rows], schema)

    ratings, verdicts = table(old + new, RATINGS_SCHEMA), table(old_verdicts + new_verdicts, VERDICTS_SCHEMA)
    store = Store(spark, str(tmp_path / "store"))
    store.write_buckets(incremental.build(table(old, RATINGS_SCHEMA), table(old_verdicts, VERDICTS_SCHEMA)), incremental.TABLE, "player_id")
    players = spark.createDataFrame([(3,), (5,), (7,), (90,)], "player_id long")
    touched = {r[0] for r in players.select(bucket_of(F.col("player_id"))).collect()}
    untouched = set(store.bucket_paths(incremental.TABLE)) - touched - {NO_BUCKET}
    before = _files(store, untouched)
    assert len(before) >= 20

    got = incremental.refresh(store, ratings, verdicts, table(new, RATINGS_SCHEMA), table(new_verdicts, VERDICTS_SCHEMA))
    expected = incremental.build(ratings, verdicts)
    assert got.columns == expected.columns == ["player_id", "position_id", "potential_label", "1", "2", "30"]
    assert rows_of_spark(got) == rows_of_spark(expected)
    assert _files(store, untouched) == before
    assert 7 not in {r.player_id for r in got.collect()}


def test_an_empty_table_keeps_its_columns(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    empty = store.write_buckets(spark.createDataFrame([], "player_id long, `1` double"), "t", "player_id")
    assert empty.columns == ["player_id", "1"] and empty.count() == 0
