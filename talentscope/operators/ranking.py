"""Running totals and row positions over a global order, without a single-task window.

``Window.partitionBy(g).orderBy(k)`` sends every row of a group ``g`` to one task.
That is fine for a few thousand rows and fatal for a class holding a third of a
billion-row table. ``running_totals`` computes the same numbers in two levels:

1. cut the order key into ``B`` ranges at approximate quantiles (a ``Bucketizer``),
2. total each (group, range) with a partially aggregated ``groupBy``; this table has
   at most groups x B rows,
3. turn those totals into per-range offsets with a window over that small table,
4. run the window inside each (group, range) only, and add the offset.

Each window task then holds about ``rows / B`` rows whatever the skew between
groups, and the result is exact: the ranges only decide where work is split.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one window task is expected to hold when a group is split into ranges.
DEFAULT_ROWS_PER_RANGE = 4_000_000


def range_buckets(
    df: DataFrame, coarse_key: str, n_rows: int, rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> DataFrame:
    """Add ``_range``: an integer range id, non-decreasing in ``coarse_key``."""
    n_ranges = max(1, -(-n_rows // rows_per_range))
    if n_ranges == 1:
        return df.withColumn("_range", F.lit(0.0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    cuts = df.select(F.col(coarse_key).cast("double").alias("_k")).approxQuantile(
        "_k", probs, 1.0 / (4 * n_ranges)
    )
    splits = [float("-inf"), *sorted(set(c for c in cuts if c is not None)), float("inf")]
    keyed = df.withColumn("_range_key", F.col(coarse_key).cast("double"))
    bucketed = Bucketizer(
        splits=splits, inputCol="_range_key", outputCol="_range", handleInvalid="keep"
    ).transform(keyed)
    return bucketed.drop("_range_key")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column | str],
    sums: dict[str, Column | str],
    coarse_key: str,
    n_rows: int,
    inclusive: bool = True,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add, for each ``name -> expr`` in ``sums``, the running sum of ``expr`` within
    ``group_cols`` in ``order_cols`` order (ties broken by row order of the frame).

    ``coarse_key`` must be a numeric column that never decreases along
    ``order_cols``; ``n_rows`` is the (approximate) row count, used to size ranges.
    With ``inclusive=False`` each sum covers only the rows strictly before the row.
    """
    inner_end = Window.currentRow if inclusive else -1
    if n_rows <= rows_per_range:
        # One range: the plain window is already small enough.
        w = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, inner_end
        )
        out = df
        for n, expr in sums.items():
            value = F.col(expr) if isinstance(expr, str) else expr
            out = out.withColumn(n, F.coalesce(F.sum(value).over(w), F.lit(0)))
        return out
    staged = range_buckets(df, coarse_key, n_rows, rows_per_range)
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", F.col(expr) if isinstance(expr, str) else expr)
    keys = [*group_cols, "_range"]
    totals = staged.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *keys, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    inner = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, inner_end
    )
    joined = staged.join(offsets, keys, "inner")
    out = joined
    for n in sums:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(inner), F.lit(0)))
    return out.drop("_range", *[f"_v_{n}" for n in sums], *[f"_o_{n}" for n in sums])


def row_positions(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    coarse_key: str,
    n_rows: int,
    name: str = "position",
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its group in a total order."""
    out = running_totals(
        df,
        group_cols,
        order_cols,
        {name: F.lit(1)},
        coarse_key,
        n_rows,
        inclusive=False,
        rows_per_range=rows_per_range,
    )
    return out.withColumn(name, F.col(name).cast("long"))
