"""Finding fixed-length windows of words or bytes that repeat across whole documents.

Every window is hashed, but only few rows are shuffled. The hash of a short run of units, a
lead, is computed at every place, and each window is tied to the least lead inside it. The
choice depends on the window's content alone, so equal windows meet under equal leads.
Neighbouring windows mostly share their lead; such a run travels as one row with one hash:

* runs of equal content repeat as a whole;
* two different runs can only share a window if they agree well beyond their lead, on its
  left or on its right. Runs that do are contested: only there are the hashes of single
  windows compared.

Equal runs of one lot of texts are reduced to their first before the shuffle, so a passage
that a third of all documents share sends one row per lot. Where such a passage begins or ends,
each document has a different run under the same lead. A lot with many runs of one lead sends
one of them there, to tell that all runs of this lead are contested. Single windows are reduced
in the same way and meet by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentscope.llm.hashing import BYTE_CODES, TextSlice, mixed, prefix_sums, run_hashes, text_slices, words_of

NO_ID = 2**63 - 1
LOT_RUNS = 200_000
LOT_WINDOWS = 1_000_000
#: A lead with more different runs in one lot is crowded.
CROWD = 8
RUNS = (
    "doc_id long, doc_key long, first int, windows int, lead long, segment long, left int, right int, "
    "repeated boolean, crowded boolean"
)


@dataclass(frozen=True)
class Windows:
    """What a window is: `width` units long, led by `lead` of them.

    With within, a window also repeats one that starts earlier in its own document.
    """

    width: int
    lead: int
    words: bool
    within: bool

    def units(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each unit, and where each text's units begin and end."""
        if not self.words:
            return BYTE_CODES[texts.data], texts.offsets
        words = words_of(texts)
        return words.codes, words.bounds


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text and doc_key, which tells rows apart that share an id but not a text.

    Documents without an id come after all others; a null text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
        text.alias("text"),
        F.xxhash64("doc_id", text).alias("doc_key"),
    )


def window_runs(codes: np.ndarray, bounds: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, lead, content, left and right side of each run.

    The last four are hashes. A window that starts at least `reach` units before its lead holds
    the left side, which is the lead and that many units before it; any other window holds the
    right side. So runs with a common window have a common side.
    """
    windows = np.maximum(np.diff(bounds) - kind.width + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, dtype) for dtype in (np.int64, np.int64, np.int64, *[np.uint64] * 4))
    sums = prefix_sums(codes)
    start = np.arange(len(codes) - kind.lead + 1)
    place = np.uint64((1 << len(codes).bit_length()) - 1)
    least = (run_hashes(sums, start, start + kind.lead) & ~place) | start.astype(np.uint64)
    # Least value of each stretch of `span` leads, doubling the stretch as far as it goes.
    span, size = kind.width - kind.lead + 1, 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    text = np.repeat(np.arange(len(windows)), windows)
    window = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + bounds[text]
    anchor = (least[window] & place).astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    count = np.diff(np.append(heads, len(anchor)))
    first, anchor, text = window[heads], anchor[heads], text[heads]
    content = mixed(run_hashes(sums, first, first + count + kind.width - 1) + count.astype(np.uint64))
    left, right = content.copy(), content.copy()  # a side that no window holds matches nothing else
    reach = (kind.width - kind.lead) // 2
    held = anchor - first >= reach
    left[held] = run_hashes(sums, anchor[held] - reach, anchor[held] + kind.lead)
    held = anchor - (first + count - 1) < reach
    right[held] = run_hashes(sums, anchor[held], anchor[held] + kind.width - reach + 1)
    return text, first - bounds[text], count, run_hashes(sums, anchor, anchor + kind.lead), content, left, right


def runs_of(docs: DataFrame, kind: Windows) -> DataFrame:
    """All runs of windows of keyed documents (columns RUNS).

    They leave in lots of about LOT_RUNS; those that repeat an earlier run of their lot are
    marked and need no partner. Runs of a crowded lead are marked too, and only one of them
    keeps the lead.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for part in text_slices(batch.column("text")):
                text, *rest = window_runs(*kind.units(part), kind)
                found.append((text + part.first_row, *rest))
                size += len(text)
                if size > LOT_RUNS:
                    yield lot(batch, found)
                    found, size = [], 0
            if found:
                yield lot(batch, found)

    def lot(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        row, first, count, lead, segment, left, right = (np.concatenate(column) for column in zip(*found, strict=True))
        doc_id, doc_key = (batch.column(name).to_numpy()[row] for name in ("doc_id", "doc_key"))
        repeated = repeats_earlier(mixed(lead ^ segment), doc_id, doc_key, first, kind.within)
        # Settled runs need no hashes; under their document's key they travel together and take little room.
        lead = np.where(repeated, doc_key.view(np.uint64), lead)
        segment, left, right = (np.where(repeated, np.uint64(0), each) for each in (segment, left, right))
        _, head, group, size = np.unique(lead, return_index=True, return_inverse=True, return_counts=True)
        crowded = ~repeated & (size[group] > CROWD)
        lead = np.where(crowded & (head[group] != np.arange(len(lead))), ~doc_key.view(np.uint64), lead)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(doc_id), pa.array(doc_key), pa.array(first, pa.int32()), pa.array(count, pa.int32()),
                pa.array(lead.view(np.int64)), pa.array(segment.view(np.int64)),
                *(pa.array(side.astype(np.uint32).view(np.int32)) for side in (left, right)),
                pa.array(repeated), pa.array(crowded),
            ],
            names=["doc_id", "doc_key", "first", "windows", "lead", "segment", "left", "right", "repeated", "crowded"],
        )

    return docs.mapInArrow(find, RUNS)


def repeats_earlier(
    content: np.ndarray, doc_id: np.ndarray, doc_key: np.ndarray, first: np.ndarray, within: bool
) -> np.ndarray:
    """Whether each entry has a twin of equal content that comes earlier."""
    order = np.lexsort((first, doc_key, doc_id, content))
    content, doc_id, doc_key, first = content[order], doc_id[order], doc_key[order], first[order]
    new = np.ones(len(order), bool)
    new[1:] = content[1:] != content[:-1]
    head = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    later = doc_id != doc_id[head]
    if within:
        later |= (doc_key != doc_key[head]) | (first != first[head])
    out = np.empty(len(order), bool)
    out[order] = later
    return out


def place_of(kind: Windows) -> Column:
    """What decides which of two equal windows is the earlier one."""
    return F.struct("doc_id", "doc_key", "first") if kind.within else F.col("doc_id")


def compared_runs(runs: DataFrame, kind: Windows) -> DataFrame:
    """Mark runs whose content has an earlier run, and add `contested`: another run may share some windows."""

    def differs(side: str) -> Column:
        same_side = Window.partitionBy("lead", side)
        return F.min("segment").over(same_side) != F.max("segment").over(same_side)

    earliest = F.min(place_of(kind)).over(Window.partitionBy("lead", "segment"))
    return (
        runs.repartition("lead")
        .withColumn("repeated", F.col("repeated") | (place_of(kind) > earliest))
        .withColumn("contested", differs("left"))
        .withColumn("contested", F.col("contested") | differs("right"))
        .withColumn("crowded", F.max("crowded").over(Window.partitionBy("lead")))
        .withColumn("contested", F.col("contested") | F.col("crowded"))
    )


def single_windows(docs: DataFrame, runs: DataFrame, kind: Windows) -> DataFrame:
    """The windows of the given runs that have an earlier twin among them: doc_key, first, windows."""
    earliest = F.min(place_of(kind)).over(Window.partitionBy("value"))
    return (
        first_windows(docs, runs, kind)
        .withColumn("repeated", F.col("repeated") | (place_of(kind) > earliest))
        .where("repeated")
        .select("doc_key", "first", "windows")
    )


def first_windows(docs: DataFrame, runs: DataFrame, kind: Windows) -> DataFrame:
    """The windows of the given runs with their hash, `value`, in lots of about LOT_WINDOWS.

    Those that repeat an earlier window of their lot are marked; neighbours among them share a
    row, which has their document's key as value.
    """
    wanted = runs.groupBy("doc_key").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("runs")
            found, size = [], 0
            for part in text_slices(batch.column("text")):
                codes, bounds = kind.units(part)
                text, first, count = flat_spans(spans.slice(part.first_row, len(part)))
                start = np.repeat(bounds[text] + first, count) + counted(count)
                values = run_hashes(prefix_sums(codes), start, start + kind.width)
                row, head = np.repeat(text + part.first_row, count), counted(count) == 0
                found.append((row, np.repeat(first, count) + counted(count), head, values))
                size += len(values)
                if size > LOT_WINDOWS:
                    yield lot(batch, found)
                    found, size = [], 0
            if found:
                yield lot(batch, found)

    def lot(batch: pa.RecordBatch, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        row, first, head, value = (np.concatenate(column) for column in zip(*found, strict=True))
        doc_id, doc_key = (batch.column(name).to_numpy()[row] for name in ("doc_id", "doc_key"))
        repeated = repeats_earlier(value, doc_id, doc_key, first, kind.within)
        head[1:] |= ~(repeated[1:] & repeated[:-1])
        heads = np.flatnonzero(head)
        length = np.diff(np.append(heads, len(head)))
        value = np.where(repeated, doc_key.view(np.uint64), value)[heads]
        return pa.RecordBatch.from_arrays(
            [
                pa.array(value.view(np.int64)), pa.array(doc_id[heads]), pa.array(doc_key[heads]),
                pa.array(first[heads], pa.int32()), pa.array(length, pa.int32()), pa.array(repeated[heads]),
            ],
            names=["value", "doc_id", "doc_key", "first", "windows", "repeated"],
        )

    schema = "value long, doc_id long, doc_key long, first int, windows int, repeated boolean"
    return docs.join(wanted, "doc_key").mapInArrow(hashes, schema)


def counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on up to each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def flat_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first and windows of every span in a column of span lists; null lists are empty."""
    counts = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    flat = spans.flatten()
    first, windows = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
    return np.repeat(np.arange(len(spans)), counts), first, windows


def repeated_spans(docs: DataFrame, compared: DataFrame, kind: Windows) -> DataFrame:
    """Per document, the windows to remove: doc_key and spans, a list of (first, windows)."""
    whole = compared.where("repeated").select("doc_key", "first", "windows")
    partly = compared.where("contested and not repeated")
    return (
        whole.unionByName(single_windows(docs, partly, kind))
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct("first", "windows")).alias("spans"))
    )


def covered(n_units: np.ndarray, spans: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For texts of n_units units each: which units a removed window covers, and each text's offset in that array."""
    offsets = np.concatenate([[0], np.cumsum(n_units)])
    text, first, windows = flat_spans(spans)
    change = np.zeros(offsets[-1] + 1, np.int64)
    np.add.at(change, offsets[text] + first, 1)
    np.add.at(change, offsets[text] + first + windows + width - 1, -1)
    return np.cumsum(change[:-1]) > 0, offsets
