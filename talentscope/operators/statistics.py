"""Pearson correlation over pairwise-complete rows, for many column pairs at once.

Each task multiplies its rows' matrix of values, and the mask of the cells that are set,
into sums for every wanted column pair. It sends one record per pair, whatever its number
of rows, and Spark adds those records up.

Values are centred on their column mean (one number per column) before the sums,
which keeps ``sum(xy) - sum(x) sum(y) / n`` free of cancellation. A side that is
constant on the pair's rows (min = max), or fewer than two rows, gives NULL rather
than a division error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.operators.transforms import column_means, q

SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy"]
LEAST, MOST = ["min_x", "min_y"], ["max_x", "max_y"]


def _pair_moments(df: DataFrame, values: list[Column], upper_triangle: bool) -> DataFrame:
    """(i, j, n, sx, sy, sxx, syy, sxy, min/max of both) per pair of value indices.

    With ``upper_triangle`` the pairs are all ``i <= j``; otherwise each of the first
    ``len(values) - 1`` values is paired with the last one. NULL and NaN cells are left
    out, and so are pairs without a complete row.
    """
    width = len(values)
    names = ["i", "j", *SUMS, *LEAST, *MOST]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entry (i, j) of each matrix is about column i, over the rows where column j is set too.
        n, total, squares, products = np.zeros((4, width, width))
        least, most = np.full((width, width), np.inf), np.full((width, width), -np.inf)
        for batch in batches:
            cells = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            known = ~np.isnan(cells)
            mask, filled = known.astype(float), np.where(known, cells, 0.0)
            n += mask.T @ mask
            total += filled.T @ mask
            squares += (filled * filled).T @ mask
            products += filled.T @ filled
            low, high = np.where(known, cells, np.inf), np.where(known, cells, -np.inf)
            for j in range(width):
                least[:, j] = np.minimum(least[:, j], low[known[:, j]].min(axis=0, initial=np.inf))
                most[:, j] = np.maximum(most[:, j], high[known[:, j]].max(axis=0, initial=-np.inf))
        i, j = np.triu_indices(width) if upper_triangle else (np.arange(width - 1), np.full(width - 1, width - 1))
        i, j = i[n[i, j] > 0], j[n[i, j] > 0]
        sums = [n[i, j].astype(np.int64), total[i, j], total[j, i], squares[i, j], squares[j, i], products[i, j]]
        ends = [least[i, j], least[j, i], most[i, j], most[j, i]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (i, j, *sums, *ends)], names=names)

    cells = df.select(*[value.cast("double").alias(f"v{place}") for place, value in enumerate(values)])
    schema = ", ".join(f"{name} {'long' if name in ('i', 'j', 'n') else 'double'}" for name in names)
    merged = [F.sum(name).alias(name) for name in SUMS]
    merged += [F.min(name).alias(name) for name in LEAST] + [F.max(name).alias(name) for name in MOST]
    found = cells.mapInArrow(add_up, schema).groupBy("i", "j").agg(*merged)
    return found.withColumns({"i": F.col("i").cast("int"), "j": F.col("j").cast("int")})


def _pearson_from_moments() -> Column:
    n = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    degenerate = (
        (F.col("n") < 2) | (F.col("min_x") == F.col("max_x")) | (F.col("min_y") == F.col("max_y"))
    )
    return F.when(~degenerate, cxy / F.sqrt(cxx * cyy))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long symmetric matrix ``(attribute_a, attribute_b, corr)``, diagonal included;
    column names are digit strings and come back as ints."""
    means = column_means(df, columns)
    values = [q(c) - F.lit(float(means[c] or 0.0)) for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    moments = _pair_moments(df, values, upper_triangle=True)
    ids = F.array(*[F.lit(int(c)) for c in columns])
    upper = moments.select(
        F.element_at(ids, F.col("i") + 1).alias("a"),
        F.element_at(ids, F.col("j") + 1).alias("b"),
        _pearson_from_moments().alias("corr"),
    )
    # Pairs with no complete row still appear, with a NULL correlation.
    every = df.sparkSession.createDataFrame(
        [(int(columns[i]), int(columns[j])) for i, j in pairs], "a int, b int"
    )
    upper = every.join(F.broadcast(upper), ["a", "b"], "left")
    lower = upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "corr")
    both = upper.unionByName(lower)
    return both.select(
        F.col("a").cast("int").alias("attribute_a"), F.col("b").cast("int").alias("attribute_b"), "corr"
    )


def correlation_with(df: DataFrame, columns: list[str], target: Column) -> DataFrame:
    """Per column: rows with a value (and a target), and its correlation with ``target``."""
    means = column_means(df.withColumn("_target", target), [*columns, "_target"])
    values = [q(c) - F.lit(float(means[c] or 0.0)) for c in columns]
    values.append(target - F.lit(float(means["_target"] or 0.0)))
    t = len(columns)
    moments = _pair_moments(df, values, upper_triangle=False)
    ids = F.array(*[F.lit(int(c)) for c in columns])
    every = df.sparkSession.createDataFrame([(i,) for i in range(t)], "i int")
    joined = every.join(moments, "i", "left")
    return joined.select(
        F.element_at(ids, F.col("i") + 1).cast("int").alias("attribute_id"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_rows"),
        _pearson_from_moments().alias("corr"),
    )
