"""Classification metrics as DataFrame aggregates, per group (for example model and fold).

* ``auc``: area under the ROC curve with tied scores counting one half. Scores are
  first reduced to (score, positives, negatives) per group, and the count of
  negatives below each score comes from ``running_totals``, so no group is sorted
  in one task.
* ``confusion_metrics``: precision, recall, F1 and accuracy with class 1 positive;
  a zero denominator gives 0.
* ``roc_points``: true and false positive rates at every distinct score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.functions import safe_ratio
from talentscope.operators.ranking import running_totals
from talentscope.operators.transforms import q


def row_mean(columns: list[str]) -> Column:
    """Mean of the non-NULL cells among ``columns``, summed left to right."""
    total = F.lit(0.0)
    count = F.lit(0)
    for c in columns:
        total = total + F.coalesce(q(c), F.lit(0.0))
        count = count + F.when(q(c).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return F.try_divide(total, count.cast("double"))


def score_counts(df: DataFrame, group_cols: list[str], score: str, label: str) -> DataFrame:
    """(group..., score, pos, neg): how many positives and negatives share each score."""
    return df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def auc(df: DataFrame, group_cols: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """(group..., auc, n_pos, n_neg); AUC is NULL when a class is empty."""
    counts = score_counts(df, group_cols, score, label).where(F.col(score).isNotNull())
    n = counts.count()
    below = running_totals(
        counts,
        group_cols,
        [score],
        {"neg_below": F.col("neg")},
        coarse_key=score,
        n_rows=n,
        inclusive=False,
    )
    sums = below.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("_wins"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    return sums.select(
        *group_cols,
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
        ).alias("auc"),
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
    )


def confusion_metrics(
    df: DataFrame, group_cols: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """(group..., precision, recall, f1, accuracy, tp, fp, tn, fn)."""
    y, p = F.col(label), F.col(prediction)
    counts = df.groupBy(*group_cols).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *group_cols,
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        "tp",
        "fp",
        "tn",
        "fn",
    )


def roc_points(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, tpr, fpr): shares of positives and negatives scoring at least each score."""
    counts = score_counts(df, [], score, label).where(F.col(score).isNotNull())
    counts = counts.withColumn("_neg_score", -F.col(score))
    n = counts.count()
    cum = running_totals(
        counts,
        [],
        ["_neg_score"],
        {"pos_at_least": F.col("pos"), "neg_at_least": F.col("neg")},
        coarse_key="_neg_score",
        n_rows=n,
        inclusive=True,
    )
    totals = counts.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg")).first()
    n_pos, n_neg = totals["n_pos"] or 0, totals["n_neg"] or 0
    return cum.select(
        F.col(score).alias("threshold"),
        (F.col("pos_at_least") / F.lit(float(n_pos)) if n_pos else F.lit(0.0)).alias("tpr"),
        (F.col("neg_at_least") / F.lit(float(n_neg)) if n_neg else F.lit(0.0)).alias("fpr"),
    )


def threshold_metrics(df: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """Confusion metrics of predicting positive when ``score > t``, for each threshold."""
    y = F.col(label)
    aggs = []
    for i, t in enumerate(thresholds):
        p = F.col(score) > F.lit(float(t))
        aggs += [
            F.count_if((y == 1) & p).alias(f"tp{i}"),
            F.count_if((y == 0) & p).alias(f"fp{i}"),
            F.count_if((y == 0) & ~F.coalesce(p, F.lit(False))).alias(f"tn{i}"),
            F.count_if((y == 1) & ~F.coalesce(p, F.lit(False))).alias(f"fn{i}"),
        ]
    row = df.agg(*aggs)
    stack = ", ".join(f"CAST({float(t)} AS DOUBLE), tp{i}, fp{i}, tn{i}, fn{i}" for i, t in enumerate(thresholds))
    long = row.selectExpr(f"stack({len(thresholds)}, {stack}) AS (threshold, tp, fp, tn, fn)")
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return long.select(
        "threshold",
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
    )
