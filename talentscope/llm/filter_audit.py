"""What each filter of a chain removes, whatever the order of the chain, and its fair share.

Five filters judge every text. How many documents a set of filters (a coalition) removes
depends only on which of the five each document fails, so the corpus shrinks to one count per
part and set of failed filters. From these 32 coalition values follow all orders of the chain,
as differences between a coalition and the same one without its latest filter, and the Shapley
values, as differences of the game's Hart-Mas-Colell potential.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
GAP = r"[\x20\x09-\x0D]+"
SHORTEST = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
AUDIT = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in COUNTS)


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as bits: few words, repeated words, many capitals, symbols."""
    words = F.filter(F.split(text, GAP), lambda word: word != "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = [
        n_words < SHORTEST,
        100 * n_distinct < LEAST_DISTINCT_PERCENT * n_words,
        100 * capitals > MOST_CAPITALS_PERCENT * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, failed (bits), n, good and toxic.

    Filter E fails a document whose text a smaller doc_id has too. Copies are counted per text
    before they meet, so a text that a third of all documents share is a few rows, and texts are
    compared by their SHA-256. No id is smaller than any id; rows with the same id and text don't
    fail each other.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        failed_by_text(text).alias("failed"),
    )
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).cast("long").alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).cast("long").alias("toxic"),
    )
    alike = ["digest", "failed", "part", "good", "toxic"]
    per_id = (
        judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]).groupBy("doc_id", *alike).agg(F.count(F.lit(1)).alias("n"))
    )
    copies = per_id.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    earliest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))["doc_id"]
    firsts = F.when(F.col("first.doc_id").eqNullSafe(F.col("earliest")), F.col("first.n")).otherwise(0)
    rows = copies.withColumn("earliest", earliest).select(
        "part", "good", "toxic",
        F.explode(
            F.array(
                F.struct("failed", firsts.alias("n")),
                F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - firsts).alias("n")),
            )
        ).alias("some"),
    )
    return rows.groupBy("part", F.col("some.failed").alias("failed")).agg(
        F.sum("some.n").alias("n"),
        F.sum(F.col("some.n") * F.col("good")).alias("good"),
        F.sum(F.col("some.n") * F.col("toxic")).alias("toxic"),
    )


def removed_by(counts: np.ndarray) -> np.ndarray:
    """Documents that each coalition removes, from the documents per set of failed filters."""
    every = np.arange(COALITIONS)
    return (every[:, None] & every > 0) @ counts


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of each coalition's game, times the number of orders, so that all are whole numbers.

    A coalition's potential is the mean over its filters of what it removes in all, plus the
    potential without that filter, which was found before.
    """
    orders = factorial(len(FILTERS))
    found = [0]
    for coalition in range(1, COALITIONS):
        members = [1 << bit for bit in range(len(FILTERS)) if coalition >> bit & 1]
        found.append((orders * int(removed[coalition]) + sum(found[coalition - one] for one in members)) // len(members))
    return np.array(found, np.int64)


def chain_steps(part: str, counts: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """A row for each order of the filters and each of its steps, from counts per set of failed filters."""
    removed, good_removed, toxic_removed = map(removed_by, (counts, good, toxic))
    potential, total, everything = potentials(removed), int(counts.sum()), COALITIONS - 1
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[bit] for bit in order), 0
        for step, bit in enumerate(order, 1):
            one = 1 << bit
            after = before | one
            here = removed[after] - removed[before]
            yield (
                part, name, step, total - removed[after], here, removed[one] - here,
                removed[everything] - removed[everything - one], good_removed[after] - good_removed[before],
                toxic_removed[after] - toxic_removed[before], potential[everything] - potential[everything - one],
            )
            before = after


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part of the corpus (its language), order of the five filters and step: what the step's filter does.

    Columns: part, filter_order, step, kept (documents left after the step), removed, redundant
    (fail the filter but were removed earlier), unique_fails (fail this filter only), good_lost and
    toxic_lost (removed here with that label) and shapley (removed by the filter, summed over all
    orders). Null texts count as empty, null languages as the part with an empty name. Labels that
    are null or belong to no document count for nothing; a document labelled more than once has
    each label that one of its rows has. Tables without documents give no rows.
    """
    rows = failure_counts(docs, labels).select("part", F.struct("failed", "n", "good", "toxic").alias("count"))
    parts = rows.groupBy("part").agg(F.collect_list("count").alias("counts"))  # at most 32 counts a part

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sums = np.zeros((3, COALITIONS), np.int64)
                for count in row["counts"]:
                    sums[:, count["failed"]] = count["n"], count["good"], count["toxic"]
                columns = zip(*chain_steps(row["part"], *sums), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=names)

    names = ["part", "filter_order", "step", *COUNTS]
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * len(COUNTS)]
    return parts.mapInArrow(steps, AUDIT)
