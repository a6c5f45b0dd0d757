"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the plain cases. A conditional random field over word shapes adds what they
miss, such as a number that stands right beside another or is written in another form. It learns
from a small table of labelled texts and tags only words near a digit or an @; all other words
are no personal data by definition, so long texts fall apart into short sequences.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.tagger import Chain, train

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
#: The tagger learns from at most this many labelled texts.
MOST_EXAMPLES = 5000
#: Words this far from a digit or an @ can belong to personal data.
REACH = 3
SLICE_CHARS = 1 << 20

# Possessive repeats and fixed beginnings find the same matches in time that grows with the text only.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_ANY_EMAIL = re.compile(r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)+")
_NOT_DIGITS = re.compile("[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = sum(int(digit) * 2 - 9 * (digit > "4") for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_valid(kind: str, value: str) -> bool:
    """Whether a value of this form can be of its kind."""
    if kind == "email":
        return _ANY_EMAIL.fullmatch(value) is not None
    if kind == "ip":
        parts = value.split(".")
        return len(parts) == 4 and all(part.isdecimal() and len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in parts)
    digits = _NOT_DIGITS.sub("", value)
    return 9 <= len(digits) <= 15 if kind == "phone" else 12 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of what the fixed patterns find; kinds may overlap."""
    found, last = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            found.append((start, 0, last))
    for kind, pattern in _PATTERNS.items():
        found += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


# ---- word shapes --------------------------------------------------------------------

_WHITE, _LOWER, _UPPER, _DIGIT, _AT, _DOT, _HYPHEN, _PLUS, _OPEN, _CLOSE, _MARK, _OTHER = range(12)
_CLASSES = np.full(129, _OTHER, np.uint8)
for _chars, _class in (
    (" \t\n\x0b\x0c\r", _WHITE), ("abcdefghijklmnopqrstuvwxyz\x80", _LOWER), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", _UPPER),
    ("0123456789", _DIGIT), ("@", _AT), (".", _DOT), ("-", _HYPHEN), ("+", _PLUS), ("(", _OPEN), (")", _CLOSE), ("_%", _MARK),
):
    _CLASSES[[ord(char) for char in _chars]] = _class
_SOLID = np.isin(np.arange(12), [_LOWER, _UPPER, _DIGIT, _AT, _PLUS, _MARK])

# A word's form; the forms from PUNCTUATION on are single characters, by class.
_WORD, _CAPITAL, _NUMBER, _DOTTED, _HYPHENED, _ADDRESS, _DIALLED, _MIXED, _PUNCTUATION = range(9)
FORMS = _PUNCTUATION + 12 + 1
_NOTHING = FORMS - 1
_SIZES, _DOTS, _GAPS = 21, 5, 3


@dataclass(frozen=True)
class Shapes:
    """Words of several texts: where they stand, whether they can start personal data, and their features."""

    start: np.ndarray
    end: np.ndarray
    telling: np.ndarray
    features: np.ndarray


_BLOCKS = np.cumsum([0, FORMS * _SIZES * _DOTS, FORMS**2 * _GAPS, FORMS**2 * _GAPS, FORMS**3, FORMS**3, FORMS * _SIZES, FORMS * _SIZES])
N_FEATURES = int(_BLOCKS[-1])


def word_shapes(text: str) -> Shapes:
    """Split texts, joined by line ends, into words and number the features of their shapes.

    A word is a run of letters, digits and @ + _ %, with dots and hyphens inside; any other
    character stands alone.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.zeros(len(codes) + 2, np.uint8)
    classes[1:-1] = _CLASSES[np.minimum(codes, 128)]
    solid = _SOLID[classes]
    run = solid.copy()
    run[1:-1] |= np.isin(classes[1:-1], [_DOT, _HYPHEN]) & solid[:-2] & solid[2:]
    alone = ~run[1:-1] & (classes[1:-1] != _WHITE)
    start = np.flatnonzero((run[1:-1] & ~run[:-2]) | alone)
    end = np.flatnonzero((run[1:-1] & ~run[2:]) | alone) + 1
    classes = classes[1:-1]

    def count(kind: int) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(classes == kind, dtype=np.int32)])
        return sums[end] - sums[start]

    digits, dots, hyphens, ats, capitals = map(count, (_DIGIT, _DOT, _HYPHEN, _AT, _UPPER))
    length, first = end - start, classes[start] if len(start) else np.zeros(0, np.uint8)
    form = np.select(
        [
            (length == 1) & ~np.isin(first, [_LOWER, _UPPER, _DIGIT]), ats > 0, (first == _PLUS) & (digits > 0), digits == length,
            (digits > 0) & (digits + dots == length), (digits > 0) & (digits + hyphens == length), digits > 0, capitals > 0,
        ],
        [_PUNCTUATION + first.astype(np.int64), _ADDRESS, _DIALLED, _NUMBER, _DOTTED, _HYPHENED, _MIXED, _CAPITAL],
        _WORD,
    )
    space = np.full(len(start) + 1, 2)
    space[1:-1] = np.where(start[1:] == end[:-1], 0, np.where((start[1:] == end[:-1] + 1) & (codes[end[:-1]] == 32), 1, 2)) if len(start) else 0
    size = np.minimum(digits, _SIZES - 1)

    def beside(values: np.ndarray, step: int, empty: int) -> np.ndarray:
        moved = np.full(len(values), empty)
        if step < 0:
            moved[-step:] = values[:step]
        else:
            moved[:-step] = values[step:]
        return moved

    before, after = beside(form, -1, _NOTHING), beside(form, 1, _NOTHING)
    columns = [
        (form * _SIZES + size) * _DOTS + np.minimum(dots, _DOTS - 1),
        (before * FORMS + form) * _GAPS + space[:-1],
        (after * FORMS + form) * _GAPS + space[1:],
        (beside(form, -2, _NOTHING) * FORMS + before) * FORMS + form,
        (beside(form, 2, _NOTHING) * FORMS + after) * FORMS + form,
        form * _SIZES + beside(size, -1, 0),
        form * _SIZES + beside(size, 1, 0),
    ]
    return Shapes(start, end, (digits > 0) | (ats > 0), np.column_stack(columns) + _BLOCKS[:-1])


# ---- the tagger ---------------------------------------------------------------------

# Tag 0 is no personal data; kind k begins with tag 2k + 1 and goes on with tag 2k + 2.
_TAGS = 2 * len(KINDS) + 1
_GOES_ON = np.arange(_TAGS) % 2 == 0
_GOES_ON[0] = False
_ALLOWED = ~_GOES_ON | (np.arange(_TAGS)[:, None] == np.arange(_TAGS)) | (np.arange(_TAGS)[:, None] + 1 == np.arange(_TAGS))


def train_tagger(examples: DataFrame) -> Chain:
    """Learn from labelled texts: text, and spans with kind, start and end in characters.

    Of more than MOST_EXAMPLES texts, those whose hashes come first are used. Words that a span
    covers only in part don't belong to it.
    """
    rows = examples.where("text is not null").orderBy(F.xxhash64("text"), "text").limit(MOST_EXAMPLES).collect()
    features, tags, lengths = [np.zeros((0, len(_BLOCKS) - 1), np.int64)], [np.zeros(0, np.int64)], []
    for row in rows:
        shapes, own = word_shapes(row["text"]), None
        own = np.zeros(len(shapes.start), np.int64)
        for span in row["spans"] or ():
            inside = np.flatnonzero((shapes.start >= span["start"]) & (shapes.end <= span["end"]))
            own[inside] = 2 * KINDS.index(span["kind"]) + 2
            own[inside[:1]] -= 1
        if len(own):
            features.append(shapes.features)
            tags.append(own)
            lengths.append(len(own))
    return train(np.concatenate(features), np.concatenate(tags), np.array(lengths, np.int64), N_FEATURES, _ALLOWED, ~_GOES_ON)


def tagged_spans(text: str, tagger: Chain) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of what the tagger finds in texts joined by line ends."""
    shapes = word_shapes(text)
    n, telling = len(shapes.start), np.flatnonzero(shapes.telling)
    if not len(telling):
        return []
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.maximum(telling - REACH, 0), 1)
    np.add.at(edges, np.minimum(telling + REACH + 1, n), -1)
    near = np.flatnonzero(np.cumsum(edges[:-1]) > 0)
    breaks = np.flatnonzero(np.diff(near) > 1) + 1
    tags = tagger.tags(shapes.features[near], np.diff(np.concatenate([[0], breaks, [len(near)]])))
    begins = np.flatnonzero(tags % 2 == 1)
    stops = np.flatnonzero((tags > 0) & (np.append(tags[1:] % 2 == 1, True) | (np.append(tags[1:], 0) == 0)))
    return [
        (int(shapes.start[near[a]]), int(tags[a]) // 2, int(shapes.end[near[b]])) for a, b in zip(begins, stops, strict=True)
    ]


def all_spans(texts: list[str], tagger: Chain) -> list[list[tuple[int, int, int, bool]]]:
    """Per text its spans in order of start and kind; the last entry says whether a pattern found it.

    What the tagger finds is added where it is valid and touches nothing that a pattern found.
    """
    found = [[(*span, True) for span in pattern_spans(text)] for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])])
    for start, kind, end in tagged_spans("\n".join(texts), tagger):
        at = int(np.searchsorted(offsets, start, side="right")) - 1
        start, end = start - int(offsets[at]), end - int(offsets[at])
        if is_valid(KINDS[kind], texts[at][start:end]):
            found[at].append((start, kind, end, False))
    for at, spans in enumerate(found):
        spans.sort()
        if not all(span[3] for span in spans):
            found[at] = _without_touching(spans)
    return found


def _without_touching(spans: list[tuple[int, int, int, bool]]) -> list[tuple[int, int, int, bool]]:
    """Drop the tagger's spans that overlap one of the patterns' spans."""
    fixed = [span for span in spans if span[3]]
    starts = np.array([span[0] for span in fixed], np.int64)
    ends = np.maximum.accumulate(np.array([0, *(span[2] for span in fixed)], np.int64))
    return [span for span in spans if span[3] or ends[np.searchsorted(starts, span[2])] <= span[0]]


def personal_spans(docs: DataFrame, tagger: Chain) -> DataFrame:
    """Personal data of every document: doc_id and spans (kind, start, end in characters, by_pattern).

    Whole texts are searched; a null text is empty. Repeated rows each give a row.
    """
    spread = docs.sparkSession.sparkContext.broadcast(tagger)
    layout = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").fill_null("")
            found: list[list] = [[]] * len(texts)
            waiting, size = [], 0
            rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False)).tolist()
            for row in [*rows, None]:
                text = "" if row is None else texts[row].as_py()
                if waiting and (row is None or size + len(text) > SLICE_CHARS):
                    for (place, _), spans in zip(waiting, all_spans([text for _, text in waiting], spread.value), strict=True):
                        found[place] = [{"kind": KINDS[k], "start": s, "end": e, "by_pattern": p} for s, k, e, p in spans]
                    waiting, size = [], 0
                if row is not None:
                    waiting.append((row, text))
                    size += len(text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, layout)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, f"doc_id long, spans {SPANS}")


def _is_of(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))


def personal_data_report(docs: DataFrame, examples: DataFrame) -> DataFrame:
    """Per document how much personal data the patterns find, a digest of their spans, and all spans.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the patterns' spans) and spans
    (also those that the tagger adds), listed as kind:start:end by start and kind.
    """
    by_pattern = F.filter("spans", lambda span: span["by_pattern"])
    counts = [F.size(F.filter(by_pattern, _is_of(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_spans(docs, train_tagger(examples)).select(
        "doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
