"""Delimited scans and the versioned store, on files written by the test itself."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from conftest import rows_of_spark, tables_dir
from pyspark.sql import functions as F

from talentscope.sources import delimited, tables
from talentscope.sources.store import Store


def test_byte_order_mark_and_crlf(spark, tmp_path):
    path = tmp_path / "verdicts.csv"
    # A made-up export: byte-order mark, CRLF line ends, no final newline, columns reordered.
    path.write_bytes(
        b"\xef\xbb\xbfpotential_label;player_id;match_id;evaluator_id;task_response_id\r\n"
        b"average;5;2;3;1\r\n highlighted;6;2;3;1"
    )
    got = [tuple(r) for r in delimited.read_verdicts_csv(spark, str(path)).orderBy("player_id").collect()]
    assert got == [(1, 2, 3, 5, "average"), (1, 2, 3, 6, " highlighted")]


def test_round_trip_of_the_tables(spark, tmp_path):
    ratings = tables.ratings(spark, tables_dir("sf0.001")).drop("submitted_at")
    verdicts = tables.verdicts(spark, tables_dir("sf0.001")).drop("decided_at")
    delimited.write_delimited(ratings, str(tmp_path / "ratings"))
    delimited.write_delimited(verdicts, str(tmp_path / "verdicts"))
    back_r = delimited.read_ratings_csv(spark, str(tmp_path / "ratings"))
    back_v = delimited.read_verdicts_csv(spark, str(tmp_path / "verdicts"))
    # NaN scores come back as NaN, and every other value exactly.
    assert rows_of_spark(back_r) == rows_of_spark(ratings)
    assert rows_of_spark(back_v) == rows_of_spark(verdicts)


def test_lenient_scan_turns_bad_numbers_into_null(spark, tmp_path):
    path = tmp_path / "r.csv"
    # A made-up export with one unreadable score.
    path.write_text(
        "task_response_id;match_id;evaluator_id;player_id;position_id;analysis_id;attribute_id;attribute_value\n"
        "1;2;3;4;5;6;7;n/a\n"
    )
    row = delimited.read_ratings_csv(spark, str(path), strict=False).first()
    assert row.attribute_value is None and row.attribute_id == 7


def test_store_versions_and_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    assert not store.has_table("t")
    store.write_table(spark.range(3), "t")
    second = store.write_table(spark.range(5).where(F.col("id") > 2), "t")
    assert sorted(r.id for r in second.collect()) == [3, 4]
    assert sorted(r.id for r in store.read_table("t").collect()) == [3, 4]
    schema = spark.range(1).schema
    assert store.read_batches("b", "rows", schema).count() == 0
    store.append_batch("b", {"rows": (spark.range(2), None)})
    store.append_batch("b", {"rows": (spark.range(3), None)})
    assert store.read_batches("b", "rows", schema).count() == 5


def test_store_writes_beside_unfinished_and_concurrent_writers(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.write_table(spark.range(1), "t")
    # Made up for the test: files of a writer that died before it committed version 2.
    spark.range(9).write.parquet(str(tmp_path / "store/tables/t/v000002"))
    assert store.write_table(spark.range(2), "t").count() == 2
    with ThreadPoolExecutor(6) as pool:
        written = list(pool.map(lambda n: store.write_table(spark.range(n), "t").count(), range(3, 9)))
    assert written == list(range(3, 9))
    assert store.read_table("t").count() in written
