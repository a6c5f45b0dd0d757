"""Cross-validation on Spark: per-fold preprocessing, concurrent fits, out-of-fold scores.

Features of model fold ``g`` are scaled with fold ``g``'s *training* statistics:
NULL cells take the training mean, then ``(x - m) / s`` with the population
deviation, 0 for a constant column. ``position_id`` is kept as it is. The statistics
of all k training splits come from one grouped pass (k rows).

``fold_view`` scales the wide table (stored once, with its fold column) for one
model fold, with that fold's statistics as literals, so no copy of the table is
stored per fold. ``prepare_folds`` builds all k views at once (k copies of each
row, bounded by k) for jobs that need them side by side, such as k-NN.

``fit_predict`` fits one MLlib estimator per fold from a driver thread pool (as
``CrossValidator(parallelism=...)`` does), scores the held-out rows and returns the
union of the out-of-fold predictions. ``fit_predict_boosted`` does the same for boosted
trees, with one task per fold, and ``fit_predict_trees`` for full-depth trees and forests.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.operators import boosting, classifiers, forests
from talentscope.operators.features import POSITIVE_LABEL
from talentscope.operators.transforms import binary_label, fold_training_stats, q, scale_with

PREDICTION_COLUMNS = ["player_id", "position_id", "potential_label", "fold", "label", "score", "prediction"]


def prepare_folds(wide: DataFrame, attrs: list[str], k: int, keys: list[str]) -> DataFrame:
    """Rows x model folds with training-fold-scaled feature arrays.

    Output: ``keys``, ``fold``, ``label`` (1 for highlighted), ``model_fold``,
    ``is_test`` (the row is in the held-out fold), ``features`` (array<double>:
    position_id, then the scaled attributes).
    """
    stats = fold_training_stats(wide, attrs, "fold").withColumnRenamed("fold", "model_fold")
    replicated = wide.select(
        *keys,
        "fold",
        binary_label("potential_label", POSITIVE_LABEL).alias("label"),
        *[q(a) for a in attrs],
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("model_fold"),
    )
    # k rows, one per fold: a bounded broadcast.
    joined = replicated.join(F.broadcast(stats), "model_fold")
    scaled = [
        scale_with(q(a), F.col(f"m_{i}"), F.col(f"s_{i}")) for i, a in enumerate(attrs)
    ]
    return joined.select(
        *keys,
        "fold",
        "label",
        "model_fold",
        (F.col("fold") == F.col("model_fold")).alias("is_test"),
        F.array(F.col("position_id").cast("double"), *scaled).alias("features"),
    )


def fold_stats_rows(wide: DataFrame, attrs: list[str]) -> dict[int, dict]:
    """Training statistics of every model fold (k rows of 3 numbers per attribute)."""
    return {int(r["fold"]): r.asDict() for r in fold_training_stats(wide, attrs, "fold").collect()}


def fold_view(wide: DataFrame, attrs: list[str], g: int, stats: dict, keys: list[str]) -> DataFrame:
    """All rows of ``wide`` scaled for model fold ``g``; ``is_test`` marks fold ``g``."""
    scaled = [
        scale_with(q(a), F.lit(stats[f"m_{i}"]).cast("double"), F.lit(stats[f"s_{i}"]).cast("double"))
        for i, a in enumerate(attrs)
    ]
    return wide.select(
        *keys,
        "fold",
        binary_label("potential_label", POSITIVE_LABEL).alias("label"),
        F.lit(g).alias("model_fold"),
        (F.col("fold") == F.lit(g)).alias("is_test"),
        F.array(F.col("position_id").cast("double"), *scaled).alias("features"),
    )


def fold_sizes(wide: DataFrame) -> dict[int, int]:
    """Training rows per model fold: all rows minus the fold's own (k numbers)."""
    counts = {int(r["fold"]): int(r["count"]) for r in wide.groupBy("fold").count().collect()}
    total = sum(counts.values())
    return {g: total - n for g, n in counts.items()}


def _vectorised(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features")).withColumn(
        "label_d", F.col("label").cast("double")
    )


def fit_fold(prepared: DataFrame, model: str, g: int, n_train: int, estimator=None):
    """Fit ``model`` on fold ``g``'s training rows of ``prepared`` (a ``fold_view`` or
    ``prepare_folds`` table); return the fitted MLlib model."""
    train = prepared.where((F.col("model_fold") == g) & ~F.col("is_test")).select("features", "label")
    est = estimator if estimator is not None else classifiers.estimator(model, n_train)
    return est.fit(_vectorised(train))


def score_rows(fitted, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Probability of class 1 and the 0/1 prediction (score > 0.5) for ``rows``."""
    scored = fitted.transform(_vectorised(rows))
    score = vector_to_array("probability").getItem(1)
    return scored.select(
        *keys,
        "fold",
        F.col("label").cast("int").alias("label"),
        score.alias("score"),
        (score > F.lit(0.5)).cast("int").alias("prediction"),
    )


def fit_predict(
    wide: DataFrame,
    attrs: list[str],
    model: str,
    keys: list[str],
    parallelism: int | None = None,
    estimator_for=None,
) -> DataFrame:
    """Out-of-fold predictions of ``model`` over ``wide`` (with its ``fold`` column):
    fit on each fold's training rows concurrently, score its held-out rows, union the
    k results (lazy)."""
    stats = fold_stats_rows(wide, attrs)
    sizes = fold_sizes(wide)

    def one(g: int) -> DataFrame:
        view = fold_view(wide, attrs, g, stats[g], keys)
        est = estimator_for(sizes.get(g, 0)) if estimator_for else None
        fitted = fit_fold(view, model, g, sizes.get(g, 0), est)
        return score_rows(fitted, view.where(F.col("is_test")), keys)

    folds = sorted(sizes)
    with ThreadPoolExecutor(max_workers=parallelism or max(1, len(folds))) as pool:
        parts = list(pool.map(one, folds))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_predict_boosted(wide: DataFrame, attrs: list[str], params: boosting.BoostingParams, keys: list[str]) -> DataFrame:
    """Out-of-fold predictions of boosted trees over ``wide`` (with its ``fold`` column)."""
    sizes = fold_sizes(wide)
    k = max(sizes, default=0) + 1
    prepared = prepare_folds(wide, attrs, k, keys)
    train = prepared.where(~F.col("is_test")).select(F.col("model_fold").alias("task"), "features", "label")
    models = boosting.fit_models(train, max(sizes.values(), default=0), [params] * k)
    test = prepared.where("is_test").select(*keys, "fold", F.col("label").cast("int").alias("label"), "features")
    score = F.col("scores")[0]
    return boosting.score_with(test, [[model] for model in models]).select(
        *keys, "fold", "label", score.alias("score"), (score > 0.5).cast("int").alias("prediction")
    )


def fit_predict_trees(wide: DataFrame, attrs: list[str], params: forests.ForestParams, keys: list[str]) -> DataFrame:
    """Out-of-fold predictions of full-depth trees over ``wide`` (with its ``fold`` column)."""
    # The checkpoint fixes the row numbers. A table of few files is dealt to all cores.
    numbered = wide.repartition(*keys).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sizes = fold_sizes(numbered)
    prepared = prepare_folds(numbered, attrs, max(sizes, default=0) + 1, [*keys, "row"])
    scores = forests.held_out_scores(prepared, len(attrs) + 1, sizes, params)
    label = binary_label("potential_label", POSITIVE_LABEL).alias("label")
    score = F.coalesce("score", F.lit(0.0))
    return numbered.select(*keys, "fold", label, "row").join(scores, "row", "left").select(
        *keys, "fold", "label", score.alias("score"), (score > 0.5).cast("int").alias("prediction")
    )
