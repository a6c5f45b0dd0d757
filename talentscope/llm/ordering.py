"""Ordered blocks: a whole table dealt out in key order, each block next to its neighbours."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows without a key come before all others.
NO_KEY = -(2**63)


@dataclass(frozen=True)
class KeyRanges:
    """Consecutive, disjoint ranges of a long key; block i holds the keys up to last[i]."""

    last: np.ndarray

    def __len__(self) -> int:
        return len(self.last)

    def block_of(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.last, keys)


def key_ranges(table: DataFrame, key: str) -> KeyRanges:
    """Cut a table's keys into ranges of similar row counts, one for each shuffle partition.

    Only the key column is read, and the driver gets one number per range.
    """
    blocks = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = table.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"))
    ranges = keys.repartitionByRange(blocks, "key").groupBy(F.spark_partition_id()).agg(F.max("key").alias("last"))
    return KeyRanges(np.array(sorted(row["last"] for row in ranges.collect()), np.int64))


def in_blocks(table: DataFrame, key: str, ranges: KeyRanges, border: bool = False) -> DataFrame:
    """Add `block`, `block_key` and `is_border` to each row.

    With border, the last row of each block is repeated, marked, in the block after it (the
    last block's in the first), so every row meets the row before it in one block.
    """
    source = table.withColumn("block_key", F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)))
    schema = source.withColumns({"block": F.lit(0), "is_border": F.lit(False)}).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("block_key").to_numpy(zero_copy_only=False)
            block = ranges.block_of(keys)
            yield labelled(batch, block, False)
            at_end = np.flatnonzero(keys == ranges.last[block]) if border and len(keys) else ()
            if len(at_end):
                yield labelled(batch.take(pa.array(at_end)), (block[at_end] + 1) % len(ranges), True)

    def labelled(batch: pa.RecordBatch, block: np.ndarray, is_border: bool) -> pa.RecordBatch:
        columns = [*batch.columns, pa.array(block, pa.int32()), pa.array(np.full(len(block), is_border))]
        return pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "block", "is_border"])

    return source.mapInArrow(assign, schema)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows again, cut so that no group of equal keys is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(key).to_numpy() for key in keys]
        changes = np.flatnonzero(np.any([column[1:] != column[:-1] for column in columns], axis=0)) + 1
        if waiting and any(waiting[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            yield pa.Table.from_batches(waiting)
            waiting = []
        if len(changes):
            yield pa.Table.from_batches([*waiting, batch.slice(0, int(changes[-1]))])
            waiting = []
        waiting.append(batch.slice(int(changes[-1]) if len(changes) else 0))
    if waiting:
        yield pa.Table.from_batches(waiting)
