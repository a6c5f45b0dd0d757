"""Exact order statistics of many columns by digits, without sorting or shuffling the values.

A double's bits, read as a whole number, order as the doubles do. Each pass over the table
counts values by their next few bits, for the ranges that still hold a wanted rank, and keeps
the one sub-range per rank that the counts point to. A range in which all values are equal is
settled. There are at most six passes, and the counts of one pass are bounded by columns x
ranks x 2^11, however many rows there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.operators.transforms import q

# Low bits left out of the range numbers in each pass; a pass reads at most 11 further bits.
PASSES = [53, 42, 31, 20, 9, 0]


def ordered_bits(values: np.ndarray) -> np.ndarray:
    """Whole numbers that order as the doubles do; the two zeros are one."""
    bits = (values + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.iinfo(np.int64).max)


def _range_counts(df: DataFrame, kept: dict[int, list[int]] | None, before: int, shift: int) -> DataFrame:
    """(place, part, n, low, high): values per column and range, within the kept ranges of the pass before."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in range(batch.num_columns) if kept is None else kept:
                values = batch.column(place).to_numpy(zero_copy_only=False)
                values = values[~np.isnan(values)]
                if kept is not None:
                    values = values[np.isin(ordered_bits(values) >> before, kept[place])]
                if not len(values):
                    continue
                values = np.sort(values)
                parts = ordered_bits(values) >> shift
                starts = np.flatnonzero(np.diff(parts, prepend=parts[0] - 1))
                ends = np.append(starts[1:], len(values))
                columns = [np.full(len(starts), place), parts[starts], ends - starts, values[starts], values[ends - 1]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["place", "part", "n", "low", "high"])

    counted = df.mapInArrow(count, "place long, part long, n long, low double, high double")
    return counted.groupBy("place", "part").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def values_at_ranks(
    df: DataFrame, columns: list[str], ranks: Callable[[int], Collection[int]]
) -> dict[str, tuple[dict[int, float], int]]:
    """Per column, the values at the wanted 0-based ranks, and the number of values.

    ranks gives a column's wanted ranks from its number of values. NULL and NaN cells are not
    values; a column without values has no ranks.
    """
    cells = df.select(*[q(name).cast("double").alias(f"v{place}") for place, name in enumerate(columns)])
    found: list[dict[int, float]] = [{} for _ in columns]
    sizes = [0] * len(columns)
    kept: dict[int, list[int]] | None = None
    # Per range that holds wanted ranks: each rank, and its place within the range.
    sought: dict[tuple[int, int], list[tuple[int, int]]] = {}
    before = 0
    for shift in PASSES:
        inside = defaultdict(list)
        for row in _range_counts(cells, kept, before, shift).collect():
            inside[row.place, 0 if kept is None else row.part >> (before - shift)].append(row)
        if kept is None:
            for place, _ in inside:
                sizes[place] = sum(row.n for row in inside[place, 0])
                sought[place, 0] = [(rank, rank) for rank in ranks(sizes[place])]
        narrowed = defaultdict(list)
        for (place, part), targets in sought.items():
            parts = sorted(inside[place, part], key=lambda row: row.part)
            ends = np.cumsum([row.n for row in parts])
            for rank, offset in targets:
                at = int(np.searchsorted(ends, offset, side="right"))
                row = parts[at]
                if row.low == row.high:
                    found[place][rank] = row.low
                else:
                    narrowed[place, row.part].append((rank, offset - int(ends[at]) + row.n))
        if not narrowed:
            break
        sought, before, kept = dict(narrowed), shift, defaultdict(list)
        for place, part in narrowed:
            kept[place].append(part)
        kept = dict(kept)
    return {name: (found[place], sizes[place]) for place, name in enumerate(columns)}
