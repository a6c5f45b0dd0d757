"""Hashes of words, word runs and byte runs over whole Arrow text columns.

Texts are hashed with polynomials modulo 2**64 taken from prefix sums, so the hash of
any run of bytes or words costs a few array operations whatever its length. Working
arrays cover one slice of a column at a time, so memory follows the slice and the
longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return separate words.
SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
SLICE_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below at least n."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        _powers = tuple(
            np.concatenate([[np.uint64(1)], np.cumprod(np.full(size - 1, base, np.uint64))])
            for base in (BASE, pow(BASE, -1, 1 << 64))
        )
    return _powers


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (splitmix64's finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = BYTE_CODES[ord("a") : ord("z") + 1]


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """sums[i]: polynomial of the first i codes."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for each pair; equal runs have equal hashes anywhere."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start])


@dataclass(frozen=True)
class TextSlice:
    """Consecutive texts of a column as UTF-8 bytes; text i is data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextSlice]:
    """Split a string column into slices of about SLICE_BYTES; a longer text is its own slice.

    A null is an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]])
        first = last


@dataclass(frozen=True)
class Words:
    """The words of a slice in order; text i has words bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray


def words_of(texts: TextSlice, lower: bool = False, gaps: np.ndarray = SPACE) -> Words:
    """Words and their hashes; with lower, A-Z count as a-z. gaps marks the bytes between words."""
    solid = ~gaps[texts.data]
    filled = texts.offsets[1:] > texts.offsets[:-1]
    heads, tails = texts.offsets[:-1][filled], texts.offsets[1:][filled] - 1
    starts, ends = solid.copy(), solid.copy()
    starts[1:] &= ~solid[:-1]
    starts[heads] = solid[heads]
    ends[:-1] &= ~solid[1:]
    ends[tails] = solid[tails]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = prefix_sums((LOWER_CODES if lower else BYTE_CODES)[texts.data])
    return Words(np.searchsorted(start, texts.offsets), start, end, run_hashes(sums, start, end))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of `width` words, in order.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    counts = np.diff(words.bounds)
    shingles = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(len(text)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.bounds[text]
    end = np.minimum(start + width, words.bounds[text + 1])
    return text, run_hashes(prefix_sums(words.codes), start, end)
