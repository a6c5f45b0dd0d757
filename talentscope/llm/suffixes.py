"""Removing long byte strings that occur earlier, with a logarithmic family of suffix indexes.

Documents arrive in batches. A batch gets a sorted array of its suffixes, sampled where a
window's least lead begins, so that any two equal windows are met by the same suffix. The
array is merge-scanned together with those of earlier batches: neighbours that share their
first bytes either agree over the whole run of windows or are compared window by window.
Each array is a level; when a batch's level is as large as an existing one, the two merge
into one of twice the size, so n batches leave at most log2(n) + 1 levels.

Suffixes are ordered by a hash of their leading bytes, not by the bytes themselves: only
equal beginnings matter here, and a hash is shorter to move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.hashing import text_slices
from talentscope.llm.ordering import key_ranges
from talentscope.llm.repeats import NO_ID, Windows, compared_runs, covered, keyed, repeated_spans, runs_of
from talentscope.llm.storage import StoredTable, stored

MATCH_BYTES = 100
BYTE_WINDOWS = Windows(width=MATCH_BYTES, lead=24, words=False, within=True)
BATCHES = 2


class SuffixLevels:
    """Levels of suffix arrays over the batches added so far."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, StoredTable]] = []

    def add(self, batch: DataFrame, last: bool = False) -> DataFrame:
        """Index keyed documents and return the runs, old or new, that have an earlier or a contested twin.

        Nothing comes after the last batch, so its level is not written and all others are deleted.
        """
        size, merged = 1, 0
        for level_size, _ in reversed(self.levels):
            if level_size != size:
                break
            size, merged = 2 * size, merged + 1
        kept = len(self.levels) - merged
        rows = runs_of(batch, BYTE_WINDOWS).withColumn("level", F.lit(kept))
        for number, (_, level) in enumerate(self.levels):
            old = level.rows.where("not repeated or crowded").drop("contested")
            rows = rows.unionByName(old.withColumn("level", F.lit(min(number, kept))))
        compared = compared_runs(rows, BYTE_WINDOWS)
        if not last:
            level = stored(compared.where((F.col("level") == kept) | F.col("repeated") | F.col("contested")))
            compared = level.rows
        found = compared.where("repeated or contested").select("doc_key", "first", "windows", "repeated", "contested")
        found = stored(found).rows
        for _, old in self.levels[0 if last else kept :]:
            old.discard()
        if last:
            self.levels.clear()
        else:
            rows = level.rows.where(F.col("level") == kept).drop("level")
            self.levels[kept:] = [(size, StoredTable(level.path, rows))]
        return found


def remove_repeated_strings(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Each document without the bytes of any MATCH_BYTES-long string that also starts earlier.

    Earlier means in a document of smaller id, or further forward in the same document.
    Matches never cross documents and are judged on the input. A null text is empty;
    documents without an id come last; rows that repeat a document lose the same bytes.
    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (removed runs).
    """
    source = keyed(docs)
    last = key_ranges(source, "doc_id").last
    cuts = sorted({int(last[len(last) * i // batches - 1]) for i in range(1, batches)} if len(last) >= batches else set())
    levels, found = SuffixLevels(), None
    for low, high in zip([None, *cuts], [*cuts, None], strict=True):
        batch = source if low is None else source.where(F.col("doc_id") > low)
        runs = levels.add(batch if high is None else batch.where(F.col("doc_id") <= high), last=high is None)
        found = runs if found is None else found.unionByName(runs)
    spans = repeated_spans(source, found, BYTE_WINDOWS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows, n_bytes = batch.slice(part.first_row, len(part)), np.diff(part.offsets)
                gone, offsets = covered(n_bytes, rows.column("spans"), MATCH_BYTES)
                starts = gone.copy()
                starts[1:] &= ~gone[:-1]
                heads = offsets[:-1][n_bytes > 0]
                starts[heads] = gone[heads]
                removed, runs = (np.diff(np.concatenate([[0], np.cumsum(each)])[offsets]) for each in (gone, starts))
                left, ends = part.data[~gone].tobytes(), np.cumsum(n_bytes - removed)
                kept = [left[end - n : end] for end, n in zip(ends, n_bytes - removed, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(kept, pa.binary()), pa.array(n_bytes), pa.array(removed), pa.array(runs)],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    cleaned = source.join(spans, "doc_key", "left").mapInArrow(cut, schema)
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def string_removals(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256, the digest of the remaining bytes."""
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
