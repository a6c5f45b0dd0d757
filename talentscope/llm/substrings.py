"""Removing token windows that an earlier document already has.

Each window of WINDOW_WORDS words has a Rabin-Karp hash. Spark counts where it occurs, and
the windows found in a document of smaller id merge into maximal intervals to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.hashing import text_slices
from talentscope.llm.repeats import NO_ID, Windows, compared_runs, covered, keyed, repeated_spans, runs_of

WINDOW_WORDS = 50
WORD_WINDOWS = Windows(width=WINDOW_WORDS, lead=12, words=True, within=False)


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Each document without the words of windows that a document of smaller id also holds.

    Words are runs of anything but space and the control characters from tab to carriage
    return, compared unchanged. Windows are judged on the input, not on what is left. A null
    text has no words; documents without an id count as the last ones; rows that repeat a
    document keep the same words. Returns doc_id, kept (the remaining words joined by one
    space), n_words and n_removed.
    """
    source = keyed(docs)
    spans = repeated_spans(source, compared_runs(runs_of(source, WORD_WINDOWS), WORD_WINDOWS), WORD_WINDOWS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = batch.slice(part.first_row, len(part))
                words = [text.encode().split() for text in rows.column("text").to_pylist()]
                n_words = np.array([len(each) for each in words], np.int64)
                gone, offsets = covered(n_words, rows.column("spans"), WINDOW_WORDS)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
                kept = [
                    b" ".join(np.array(each, object)[~gone[start : start + len(each)]] if n else each).decode()
                    for each, start, n in zip(words, offsets, removed, strict=False)
                ]
                columns = [rows.column("doc_id"), pa.array(kept, pa.string()), pa.array(n_words), pa.array(removed)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_words", "n_removed"])

    cleaned = source.join(spans, "doc_key", "left").mapInArrow(cut, "doc_id long, kept string, n_words long, n_removed long")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def window_removals(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256, the digest of the remaining words."""
    return remove_repeated_windows(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
