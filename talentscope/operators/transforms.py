"""Feature transforms on the wide table: label encoding, mean imputation, z-scaling.

Statistics are always computed in one aggregate over all columns; only one number
per column (a mean or a deviation) reaches the driver, and the transform itself is
a projection of built-in column expressions.

The per-fold variants compute the statistics of every training split from one
``groupBy(fold)`` aggregate: the training statistics of fold ``g`` are the totals
minus fold ``g``'s own sums, so k folds cost one pass instead of k.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def q(name: str) -> Column:
    """A column by name, quoted so digit-only names work."""
    return F.col(f"`{name}`")


def label_encode(df: DataFrame, column: str, output: str) -> DataFrame:
    """Number the sorted distinct values of ``column`` from 0 (``average`` -> 0)."""
    model = StringIndexer(inputCol=column, outputCol=output, stringOrderType="alphabetAsc").fit(df)
    return model.transform(df).withColumn(output, F.col(output).cast("int"))


def binary_label(column: str, positive: str) -> Column:
    """1 when ``column`` equals ``positive``, else 0."""
    return F.when(F.col(column) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def column_means(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(q(c)).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_mean(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL cells by their column's mean over all rows; other cells stay."""
    means = column_means(df, columns)
    return df.select(
        *[
            F.coalesce(q(c), F.lit(means[c]).cast("double")).alias(c) if c in means else q(c)
            for c in df.columns
        ]
    )


def standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Z-score with the mean and population deviation of each column's non-NULL cells.

    A constant column becomes 0; NULL cells stay NULL.
    """
    row = df.agg(
        *[F.avg(q(c)).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(q(c)).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    stats = {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}
    return df.select(*[_scaled(q(c), *stats[c]).alias(c) if c in stats else q(c) for c in df.columns])


def _scaled(x: Column, mean, sd) -> Column:
    if mean is None or sd is None or sd == 0:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(float(mean))) / F.lit(float(sd))


def fold_training_stats(df: DataFrame, columns: list[str], fold_col: str = "fold") -> DataFrame:
    """Per fold ``g``: count, mean and population deviation of each column over the
    rows *not* in fold ``g`` (its training rows), as one row per fold.

    Sums are taken about each column's overall mean (one number per column, from a
    first aggregate), which keeps ``sum(d^2)/n - (sum(d)/n)^2`` free of cancellation.
    Output columns: ``fold``, and ``n_<i>``, ``m_<i>``, ``s_<i>`` for the i-th column.
    """
    centres = column_means(df, columns)
    d = {c: q(c) - F.lit(float(centres[c] or 0.0)) for c in columns}
    per_fold = df.groupBy(fold_col).agg(
        *[F.count(q(c)).alias(f"c_{i}") for i, c in enumerate(columns)],
        *[F.sum(d[c]).alias(f"x_{i}") for i, c in enumerate(columns)],
        *[F.sum(d[c] * d[c]).alias(f"xx_{i}") for i, c in enumerate(columns)],
    )
    # The per-fold table has k rows, so a window over all of it is tiny.
    everything = Window.partitionBy()
    totals = [
        F.sum(F.col(f"{p}_{i}")).over(everything).alias(f"t{p}_{i}")
        for i in range(len(columns))
        for p in ("c", "x", "xx")
    ]
    with_totals = per_fold.select("*", *totals)
    out = [F.col(fold_col).alias("fold")]
    for i, c in enumerate(columns):
        n = F.col(f"tc_{i}") - F.coalesce(F.col(f"c_{i}"), F.lit(0))
        sx = F.coalesce(F.col(f"tx_{i}"), F.lit(0.0)) - F.coalesce(F.col(f"x_{i}"), F.lit(0.0))
        sxx = F.coalesce(F.col(f"txx_{i}"), F.lit(0.0)) - F.coalesce(F.col(f"xx_{i}"), F.lit(0.0))
        mean = F.when(n > 0, F.lit(float(centres[c] or 0.0)) + sx / n)
        var = F.when(n > 0, F.greatest(sxx / n - (sx / n) * (sx / n), F.lit(0.0)))
        out += [n.alias(f"n_{i}"), mean.alias(f"m_{i}"), F.sqrt(var).alias(f"s_{i}")]
    return with_totals.select(*out)


def scale_with(x: Column, mean: Column, sd: Column) -> Column:
    """``(x - mean) / sd`` with NULL cells set to the mean first; 0 when ``sd`` is 0.

    A column with no training value has a NULL mean; it is treated as 0.
    """
    m = F.coalesce(mean, F.lit(0.0))
    filled = F.coalesce(x, m)
    return F.when(F.coalesce(sd, F.lit(0.0)) == 0.0, F.lit(0.0)).otherwise((filled - m) / sd)
