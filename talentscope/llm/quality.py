"""Quality scores learnt from preference pairs (Bradley-Terry ranking).

Each pair holds a good and a poor text. The chance that the good one is preferred is a
logistic function of the difference of their scores, so the weights come from a logistic
regression on feature differences. All labelled documents are dealt into parts that are
fitted side by side, and the weights are the mean over the parts. The cut between good and
poor is a quantile of the scores of all labelled documents: the share of poor ones.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.hashing import SPACE, text_slices, words_of
from talentscope.llm.labels import dealt_parts, in_fold, known_labels
from talentscope.operators.selection import values_at_ranks

#: Rows of each kind that a part holds, about, and the preference pairs made of them.
PART_ROWS = 4000
PAIRS = 40_000
NEWTON_STEPS = 25
RIDGE = 1e-3
THRESHOLD = 0.5

_CLASSES = {
    "capital": np.array([chr(b).isupper() and b < 128 for b in range(256)]),
    "letter": np.array([b >= 128 or chr(b).isalpha() for b in range(256)]),
    "digit": np.array([chr(b).isdigit() and b < 128 for b in range(256)]),
    "stop": np.isin(np.arange(256), list(b".,;:?'\"")),
    "shout": np.isin(np.arange(256), list(b"!")),
    "bar": np.isin(np.arange(256), list(b"|<>{}[]/\\=_~^")),
    "sign": np.isin(np.arange(256), list(b"#$%&*@+")),
}


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values[bounds[i]:bounds[i + 1]] for each i."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of character classes, repeats and lengths."""
    parts = []
    for part in text_slices(texts):
        words = words_of(part, lower=True)
        size, count = np.diff(part.offsets), np.diff(words.bounds)
        visible = np.maximum(size - _sums(SPACE[part.data], part.offsets), 1)
        shares = [_sums(table[part.data], part.offsets) / visible for table in _CLASSES.values()]
        same = np.zeros(len(words.codes), bool)
        same[1:] = words.codes[1:] == words.codes[:-1]
        same[words.bounds[:-1][count > 0]] = False
        text = np.repeat(np.arange(len(part)), count)
        order = np.lexsort((words.codes, text))
        new = np.ones(len(order), bool)
        new[1:] = (words.codes[order][1:] != words.codes[order][:-1]) | (text[order][1:] != text[order][:-1])
        distinct = np.bincount(text[order][new], minlength=len(part))
        some = np.maximum(count, 1)
        shares += [_sums(same, words.bounds) / some, distinct / some]
        parts.append(
            np.column_stack([*shares, *(np.log(np.asarray(s) + 0.003) for s in shares), np.log1p(count), visible / some / 10])
        )
    return np.concatenate(parts) if parts else np.zeros((0, 2 * (len(_CLASSES) + 2) + 2))


@dataclass(frozen=True)
class QualityModel:
    """Score of a text: measures @ weights, less the cut between poor and good."""

    weights: np.ndarray
    cut: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        values = text_measures(texts) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def preference_weights(measures: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Learn weights of standardised measures by Newton's method from preference pairs in which every row takes part."""
    draw = np.random.default_rng(7)
    pairs = max(PAIRS, len(good))
    better, worse = (measures[np.resize(draw.permutation(np.flatnonzero(side)), pairs)] for side in (good, ~good))
    difference, weights = better - worse, np.zeros(measures.shape[1])
    for _ in range(NEWTON_STEPS):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
        slope = RIDGE * weights - difference.T @ doubt / pairs
        curve = (difference.T * (doubt * (1 - doubt))) @ difference / pairs + RIDGE * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def fit(rows: DataFrame, part_rows: int = PART_ROWS) -> QualityModel:
    """Fit on all rows, which have doc_id, measures and label (1 for good).

    Without both kinds of text nothing can be ranked: every text then scores 0.5.
    """
    width = text_measures(pa.array([""])).shape[1]
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return QualityModel(np.zeros(width), 0.0)
    parts = dealt_parts(rows, counts, part_rows)
    cells = [F.col("measures")[place] for place in range(width)]
    moments = parts.agg(*[F.avg(cell) for cell in cells], *[F.stddev_pop(cell) for cell in cells]).first()
    centre, scale = np.array(moments[:width]), np.array(moments[width:]) + 1e-6

    def fit_part(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        good = part.column("label").to_numpy().astype(bool)
        both = good.any() and not good.all()
        weights = [preference_weights((_matrix(part.column("measures")) - centre) / scale, good)] if both else []
        number = part.column("part").slice(0, len(weights)).combine_chunks()
        return pa.table({"part": number, "weights": pa.array(weights, pa.list_(pa.float64()))})

    fitted = parts.groupBy("part").applyInArrow(fit_part, "part long, weights array<double>").collect()
    weights = np.mean([row["weights"] for row in sorted(fitted)], axis=0) / scale
    score = functools.reduce(operator.add, [cell * float(weight) for cell, weight in zip(cells, weights, strict=True)])
    last_poor = min(counts[0] - 1, sum(counts.values()) - 2)
    found, _ = values_at_ranks(rows.select(score.alias("score")), ["score"], lambda _: (last_poor, last_poor + 1))["score"]
    return QualityModel(weights, sum(found.values()) / 2)


def train_quality(docs: DataFrame, labels: DataFrame, part_rows: int = PART_ROWS) -> QualityModel:
    """Fit on every document that is labelled good or poor.

    Texts are measured where they are; only their measures meet the labels.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = pa.array(list(text_measures(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), measures], names=["doc_id", "measures"])

    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, measures array<double>")
    rows = measured.join(known_labels(labels, "quality"), "doc_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit(rows, part_rows)
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """Add column `name`, from 0 to 1, to every document; a null text is scored as empty."""
    spread = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.withColumn(name, F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(spread.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, name])

    return docs.mapInArrow(score, schema)


def quality_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that saw no label of the held-out third.

    Returns doc_id, held_out, score and predicted (1 from THRESHOLD up).
    """
    held_out = in_fold(3, 1)
    model = train_quality(docs.where(~held_out), labels.where(~held_out))
    scored = score_quality(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
