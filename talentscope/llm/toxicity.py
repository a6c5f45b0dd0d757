"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic texts are the positives; all other sampled texts are unlabelled, as toxic
ones hide among them. The classifier is linear over hashed words and word beginnings and is
trained with numpy to minimise a risk that corrects for the class prior: the unlabelled
texts count as negatives, less the share of positives among them, and that difference is
kept from falling below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.llm.hashing import BYTE_CODES, LOWER_CODES, mixed, prefix_sums, run_hashes, text_slices, words_of
from talentscope.llm.labels import SAMPLE_PER_CLASS, in_fold, labelled_sample

BUCKETS = 1 << 20
FEATURES = 4096
STEM_BYTES = 5
STEPS = 400
RATE = 0.05
DECAY = 1e-3
THRESHOLD = 0.3

#: Letters make words here: other ASCII characters separate them.
_GAPS = np.array([byte < 128 and not chr(byte).isalpha() for byte in range(256)])


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each text's distinct words and word beginnings."""
    rows, buckets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in text_slices(texts):
        words = words_of(part, lower=True, gaps=_GAPS)
        text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        stems = run_hashes(
            prefix_sums(LOWER_CODES[part.data]), words.start, np.minimum(words.start + STEM_BYTES, words.end)
        )
        stems = mixed(stems + BYTE_CODES[0])
        keys = np.concatenate([words.codes, stems]) >> np.uint64(64 - BUCKETS.bit_length() + 1)
        found = np.unique(np.concatenate([text, text]) * BUCKETS + keys.astype(np.int64))
        rows.append(found // BUCKETS + part.first_row)
        buckets.append(found % BUCKETS)
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """weights holds one value per bucket; most are zero."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        row, bucket = text_features(texts)
        total = np.bincount(row, self.weights[bucket], minlength=len(texts)) + self.bias
        return 1 / (1 + np.exp(-total))


def telling_buckets(row: np.ndarray, bucket: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Buckets that positives hold far more often than unlabelled texts, the most telling FEATURES of them."""
    is_positive = positive[row]
    held = np.bincount(bucket[is_positive], minlength=BUCKETS)
    other = np.bincount(bucket[~is_positive], minlength=BUCKETS)
    share, base = held / max(1, positive.sum()), (other + 1) / max(1, (~positive).sum())
    gain = np.where(held >= 3, share * np.log(np.maximum(share, 1e-12) / base), 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    return best[gain[best] > 0]


def fit(texts: pa.Array, positive: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise prior * loss(positives as 1) + max(0, loss(unlabelled as 0) - prior * loss(positives as 0))."""
    weights = np.zeros(BUCKETS, np.float32)
    if not positive.any() or positive.all():
        return ToxicityModel(weights, float(np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))))
    row, bucket = text_features(texts)
    kept = telling_buckets(row, bucket, positive)
    place = np.full(BUCKETS, -1)
    place[kept] = np.arange(len(kept))
    row, column = row[place[bucket] >= 0], place[bucket][place[bucket] >= 0]
    n_positive, n_unlabelled = positive.sum(), (~positive).sum()
    theta = np.append(np.zeros(len(kept)), np.log(prior / (1 - prior)))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        total = np.bincount(row, theta[column], minlength=len(positive)) + theta[-1]
        as_one = 1 / (1 + np.exp(-total))
        as_zero_loss = np.logaddexp(0, total)
        negative_risk = as_zero_loss[~positive].mean() - prior * as_zero_loss[positive].mean()
        # Gradients of the logistic losses by the scores; below zero the negative risk is pushed back up.
        sign = 1.0 if negative_risk >= 0 else -1.0
        slope = np.where(
            positive,
            prior * ((as_one - 1) * (sign > 0) - sign * as_one) / n_positive,
            sign * as_one / n_unlabelled,
        )
        gradient = np.append(np.bincount(column, slope[row], minlength=len(kept)), slope.sum())
        gradient[:-1] += DECAY * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights[kept] = theta[:-1]
    return ToxicityModel(weights, float(theta[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on a sample of at most per_class toxic and per_class other labelled documents.

    The class prior is the share of toxic rows among all given labels. The unlabelled part
    of the sample is mixed to hold that share of toxic texts, as the corpus does.
    """
    counts = {row["toxic"]: row["count"] for row in labels.where("toxic in (0, 1)").groupBy("toxic").count().collect()}
    prior = min(max(counts.get(1, 0) / max(1, sum(counts.values())), 1e-4), 0.5)
    sample = labelled_sample(docs, labels, "toxic", per_class).toArrow()
    toxic = sample.column("label").to_numpy().astype(bool)
    hidden = np.flatnonzero(toxic)[: round((~toxic).sum() * prior / (1 - prior))]
    texts = pa.concat_tables([sample, sample.take(pa.array(hidden, pa.int64()))]).column("text")
    return fit(texts, np.append(toxic, np.zeros(len(hidden), bool)), prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, from 0 to 1, to doc_id of every document; a null text is scored as empty."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(spread.value.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def toxicity_of_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score all documents with a model that saw no label of the held-out quarter.

    Returns doc_id, held_out, score and predicted (1 from THRESHOLD up).
    """
    held_out = in_fold(4, 2)
    model = train_toxicity(docs.where(~held_out), labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
