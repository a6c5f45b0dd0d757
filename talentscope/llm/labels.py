"""Labelled documents for training, and the rule that holds labels out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Classifiers learn from at most this many labelled rows of each class.
SAMPLE_PER_CLASS = 4000


def in_fold(folds: int, fold: int) -> Column:
    """Whether crc32 of a document's id, as text, modulo `folds` is `fold`; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """doc_id and label, 0 or 1, of every labelled document; one labelled more than once has its larger label."""
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def dealt_parts(rows: DataFrame, counts: dict[int, int], part_rows: int) -> DataFrame:
    """Deal all rows, by a hash of doc_id, into parts of about part_rows rows of each label, numbered in column `part`.

    counts has the number of rows of label 0 and of label 1. The rows of the rarer label go to
    several parts, so that each part holds both.
    """
    parts = {label: -(-count // part_rows) for label, count in counts.items()}
    own = F.when(F.col("label") == 1, parts[1]).otherwise(parts[0]).cast("long")
    first = F.pmod(F.xxhash64("doc_id"), own)
    return rows.withColumn("part", F.explode(F.sequence(first, F.lit(max(parts.values()) - 1).cast("long"), own)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Documents with label 0 or 1, at most per_class of each, chosen by a hash of their ids.

    Returns text and label. A document labelled more than once counts once, with its larger
    label; labels that are null or belong to no document are not used. Only the sampled
    ids, whose number per_class bounds, are sent to all tasks.
    """
    known = known_labels(labels, label)
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("label") == value).orderBy(order, "doc_id").limit(per_class) for value in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))
    return docs.select("doc_id", "text").join(ids, "doc_id").select("text", "label")
