"""Cross-validation fold assignment as DataFrame columns.

``stratified_folds`` reproduces stratified, unshuffled k-fold: rows in key order,
classes taken in order of first appearance; a class of ``n`` rows preceded by ``o``
rows of earlier classes gives fold ``f`` as many rows as there are integers ``p``
in ``[o, o + n)`` with ``p mod k = f``, and its rows fill fold 0 first, then fold 1,
and so on. Only one small row per class reaches the driver; each row's position
within its class comes from ``row_positions``, which never sorts a class in one task.

``grouped_folds`` keeps every row of a group (a player) in one fold. Groups are
ordered by a hash of the group id and dealt round-robin, so folds are balanced by
group count, every fold is non-empty once there are ``k`` groups, and the
assignment is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.operators.ranking import row_positions

# Refuse to stratify on something that is not a class label.
MAX_CLASSES = 1000


def class_fold_bounds(sizes: list[int], k: int) -> list[list[int]]:
    """For each class (in first-appearance order) the cumulative row counts that end
    folds 0..k-1: the class's row at position ``r`` belongs to the first fold whose
    bound exceeds ``r``."""
    bounds = []
    offset = 0
    for n in sizes:
        per_fold = [0] * k
        if n:
            q, r = divmod(n, k)
            per_fold = [q] * k
            start = offset % k
            for j in range(r):
                per_fold[(start + j) % k] += 1
        running, ends = 0, []
        for c in per_fold:
            running += c
            ends.append(running)
        bounds.append(ends)
        offset += n
    return bounds


def fold_from_bounds(position: Column, bounds: Column) -> Column:
    """Number of fold bounds at or below ``position``: the fold index."""
    return F.size(F.filter(bounds, lambda b: b <= position)).cast("int")


def stratified_folds(
    df: DataFrame,
    label: str,
    order_cols: list[str],
    k: int,
    coarse_key: str,
    fold_col: str = "fold",
) -> DataFrame:
    """Add ``fold_col`` by stratified, unshuffled k-fold in ``order_cols`` order.

    ``coarse_key`` is a numeric column that never decreases along ``order_cols``
    (the first key, for example); it only decides how the work is split.
    """
    first_key = F.struct(*[F.col(c) for c in order_cols])
    classes = (
        df.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"), F.min(first_key).alias("first"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    classes.sort(key=lambda r: tuple(r["first"]))
    bounds = class_fold_bounds([r["n"] for r in classes], k)
    n_rows = sum(r["n"] for r in classes)
    by_class = F.create_map(
        *[x for r, b in zip(classes, bounds) for x in (F.lit(r[label]), F.array(*[F.lit(v) for v in b]))]
    )
    positioned = row_positions(df, [label], order_cols, coarse_key, n_rows, name="_pos")
    return positioned.withColumn(fold_col, fold_from_bounds(F.col("_pos"), by_class[F.col(label)])).drop(
        "_pos"
    )


def grouped_folds(df: DataFrame, group_col: str, k: int, fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` so all rows of one ``group_col`` value share a fold."""
    groups = df.select(group_col).distinct().withColumn("_h", F.xxhash64(group_col))
    n_groups = groups.count()
    dealt = row_positions(groups, [], ["_h", group_col], "_h", n_groups, name="_pos").select(
        group_col, (F.col("_pos") % F.lit(k)).cast("int").alias(fold_col)
    )
    return df.join(dealt, group_col, "inner")
