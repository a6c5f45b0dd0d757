"""Document fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The top bits choose one of BINS bins and every bin keeps
its least hash. An empty bin borrows from a filled one, found along a probe sequence that is
the same for all documents (optimal densification), so fingerprints stay comparable. Only
the BITS low-order bits of each bin are stored; the share of bins that agree by chance is
taken out of every comparison.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.hashing import mixed, shingle_hashes, text_slices, words_of
from talentscope.llm.ordering import in_blocks, key_ranges

BINS = 512
BITS = 4
SHINGLE_WORDS = 5

_EMPTY = np.uint64(2**64 - 1)
_STEPS = mixed(np.arange(BINS, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mixed(np.arange(BINS, 2 * BINS, dtype=np.uint64))


def bin_minima(text: np.ndarray, hashes: np.ndarray, n_texts: int) -> np.ndarray:
    """Least hash of each text's bins (texts x BINS); bins without a hash hold the largest value."""
    shift = np.uint64(64 - BINS.bit_length() + 1)
    minima = np.full(n_texts * BINS, _EMPTY)
    np.minimum.at(minima, text * BINS + (hashes >> shift).astype(np.int64), hashes)
    return minima.reshape(n_texts, BINS)


def densified(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins from the first filled bin of their probe sequence; texts without hashes stay empty."""
    filled = minima != _EMPTY
    row, column = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out = minima.copy()
    for attempt in range(1, BINS + 1):
        if not len(row):
            break
        probe = ((_OFFSETS[column] + np.uint64(attempt) * _STEPS[column]) % np.uint64(BINS)).astype(np.int64)
        hit = filled[row, probe]
        out[row[hit], column[hit]] = mixed(minima[row[hit], probe[hit]] + np.uint64(attempt))
        row, column = row[~hit], column[~hit]
    return out


def fingerprints(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of each text's bins (texts x BINS, uint8), and which texts have words."""
    parts, worded = [np.zeros((0, BINS), np.uint8)], [np.zeros(0, bool)]
    for part in text_slices(texts):
        words = words_of(part, lower=True)
        bins = densified(bin_minima(*shingle_hashes(words, SHINGLE_WORDS), len(part)))
        worded.append(np.diff(words.bounds) > 0)
        parts.append(np.where(worded[-1][:, None], bins & np.uint64(2**BITS - 1), 0).astype(np.uint8))
    return np.concatenate(parts), np.concatenate(worded)


def packed(bits: np.ndarray, worded: np.ndarray) -> list[str]:
    """Fingerprints as text: two bins a byte in base64; empty for texts without words."""
    pairs = (bits[:, 0::2] << BITS) | bits[:, 1::2]
    return [base64.b64encode(row.tobytes()).decode() if some else "" for row, some in zip(pairs, worded, strict=True)]


def likeness(a: np.ndarray, a_worded: np.ndarray, b: np.ndarray, b_worded: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets, row by row.

    Bins of unlike sets agree with probability 2**-BITS; the estimate corrects for it.
    Two texts without words are alike (1); one without words is unlike any other (0).
    """
    chance = 2.0**-BITS
    estimate = np.clip(((a == b).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where(a_worded & b_worded, estimate, (a_worded == b_worded).astype(float))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited copy, and compare with both that and the next document.

    Documents stand in descending doc_id order; after the last comes the first. The edited
    copy has the last third of its code points replaced by the beginning of the next
    document. A null text counts as empty. Documents without an id come last; rows that
    repeat an id stand in descending order of their texts.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited
    and near_next.
    """
    source = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = key_ranges(source, "doc_id")
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    return (
        in_blocks(source, "doc_id", ranges, border=True)
        .repartition(max(1, len(ranges)), "block")
        .sortWithinPartitions("block", "is_border", F.desc("block_key"), F.desc("text"))
        .mapInArrow(_compare_neighbours, schema)
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive in order; each is compared with the one after it, and the last waits for the next batch."""
    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        waiting = table.slice(table.num_rows - 1)
        for first in range(0, table.num_rows - 1, 1000):
            yield from _compared(table.slice(first, 1001))


def _compared(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Compare each row but the last with its successor; border rows only serve as successors."""
    own = np.flatnonzero(~rows.column("is_border").to_numpy()[:-1])
    if not len(own):
        return
    texts = rows.column("text").to_pylist()
    cut = [len(texts[i]) // 3 for i in own]
    edited = [texts[i][: len(texts[i]) - n] + texts[i + 1][:n] for i, n in zip(own, cut, strict=True)]
    bits, worded = fingerprints(pa.array(texts, pa.large_string()))
    edited_bits, edited_worded = fingerprints(pa.array(edited, pa.large_string()))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    columns = [
        rows.column("doc_id").combine_chunks().take(pa.array(own)).cast(pa.int64()),
        pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
        pa.array(packed(bits[own], worded[own])),
        pa.array(packed(edited_bits, edited_worded)),
        pa.array(likeness(bits[own], worded[own], edited_bits, edited_worded)),
        pa.array(likeness(bits[own], worded[own], bits[own + 1], worded[own + 1])),
    ]
    yield pa.RecordBatch.from_arrays(columns, names=names)
