"""Model jobs: out-of-fold predictions of every classifier, per-fold metrics and the
leaderboards, and the coefficients of the logistic model fitted on all rows.

Every cross-validation run starts from the written feature table. A fingerprint of
the raw inputs (row counts and sums of row hashes, one scan without a shuffle)
names the folded table and each model's predictions in the store, so a model is
fitted once per fold for given inputs and fold scheme, and every metric and
leaderboard reuses those predictions.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators import boosting, classifiers, crossval, features, folds, forests, knn, metrics
from talentscope.operators.transforms import binary_label, column_means, q, scale_with
from talentscope.plans.analysis import CV_FOLDS, with_stratified_folds
from talentscope.plans.features import write_feature_table
from talentscope.sources import tables
from talentscope.sources.store import Store

# Bumped whenever preprocessing or a preset changes, so stored predictions of an
# older definition are never reused.
DEFINITION_VERSION = 3
METRICS = ["roc_auc", "f1", "precision", "recall", "accuracy"]
SCHEMES = ("stratified", "grouped")


def fingerprint(df: DataFrame) -> str:
    """Content fingerprint of a table: row count and the sum of 64-bit row hashes
    (one scan with map-side partial sums, no shuffle)."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*[q(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")
    ).first()
    return f"{row['n']}_{abs(int(row['h'] or 0)) % (10 ** 12)}"


def input_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Fingerprint of the inputs the feature table is built from, and of the
    definitions applied to them."""
    parts = [fingerprint(tables.read_table(spark, tables_dir, name)) for name in ("ratings", "verdicts")]
    return "_".join(parts) + f"_v{DEFINITION_VERSION}"


def _with_folds(wide: DataFrame, scheme: str, k: int) -> DataFrame:
    if scheme == "stratified":
        return with_stratified_folds(wide, k)
    if scheme == "grouped":
        return folds.grouped_folds(wide, "player_id", k)
    raise ValueError(f"unknown fold scheme {scheme!r}")


class CrossValidation:
    """Prepared folds and stored out-of-fold predictions for one input and fold scheme.

    wide is the feature table of these inputs where it is at hand already; else it is built when needed.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, scheme: str = "stratified", k: int = CV_FOLDS, wide: DataFrame | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.scheme = scheme
        self.k = k
        self.wide = wide
        self.store = Store.for_session(spark, tables_dir)
        self.store.checkpoint_dir()
        self.tag = f"{scheme}{k}_{input_fingerprint(spark, tables_dir)}"

    @cached_property
    def attrs(self) -> list[str]:
        """Attribute columns of the feature table, in ascending id."""
        return features.attribute_columns(self.folded())

    def folded(self) -> DataFrame:
        """The wide table with its fold column, written once (not once per fold)."""
        name = f"cv_folds_{self.tag}"
        if self.store.has_table(name):
            return self.store.read_table(name)
        wide = write_feature_table(self.spark, self.tables_dir, self.store) if self.wide is None else self.wide
        return self.store.write_table(_with_folds(wide, self.scheme, self.k), name)

    def prepared(self) -> DataFrame:
        """All k scaled fold views side by side (built on the fly, not stored)."""
        # A stored table of few files is dealt to all cores before each row becomes k.
        dealt = self.folded().repartition(*features.WIDE_KEYS)
        return crossval.prepare_folds(dealt, self.attrs, self.k, features.WIDE_KEYS)

    def predictions(self, model: str) -> DataFrame:
        """Out-of-fold predictions of ``model``, fitted once per fold and stored."""
        name = f"cv_predictions_{model}_{self.tag}"
        if self.store.has_table(name):
            return self.store.read_table(name)
        if model in ("knn", "knn_approx"):
            # The k scaled views feed several steps of the search: keep them for this job.
            prepared = self.prepared().persist(StorageLevel.MEMORY_AND_DISK)
            try:
                preds = knn.knn_predictions(
                    prepared, features.WIDE_KEYS, len(self.attrs), exact=(model == "knn")
                )
                return self.store.write_table(preds.select(*crossval.PREDICTION_COLUMNS), name)
            finally:
                prepared.unpersist()
        if model in boosting.PRESETS:
            preds = crossval.fit_predict_boosted(self.folded(), self.attrs, boosting.PRESETS[model], features.WIDE_KEYS)
        elif model in forests.PRESETS:
            preds = crossval.fit_predict_trees(self.folded(), self.attrs, forests.PRESETS[model], features.WIDE_KEYS)
        else:
            preds = crossval.fit_predict(self.folded(), self.attrs, model, features.WIDE_KEYS)
        return self.store.write_table(preds.select(*crossval.PREDICTION_COLUMNS), name)

    def fold_metrics(self, model: str) -> DataFrame:
        """(model, fold, metric, value) for the five metrics on each held-out fold."""
        return fold_metrics(self.predictions(model), model)


def fold_metrics(preds: DataFrame, model: str) -> DataFrame:
    aucs = metrics.auc(preds, ["fold"]).select("fold", F.col("auc").alias("roc_auc"))
    conf = metrics.confusion_metrics(preds, ["fold"])
    joined = conf.join(aucs, "fold", "left")
    stack = ", ".join(f"'{m}', {m}" for m in METRICS)
    return joined.select(
        F.lit(model).alias("model"),
        F.col("fold").cast("int").alias("fold"),
        F.expr(f"stack({len(METRICS)}, {stack}) AS (metric, value)"),
    )


def leaderboard(per_fold: DataFrame) -> DataFrame:
    """Unweighted mean of each (model, metric) over folds, rounded to 4 decimals."""
    return per_fold.groupBy("model", "metric").agg(F.round(F.avg("value"), 4).alias("value"))


# ---- registered jobs ---------------------------------------------------------------


def _cv_predictions(model: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return CrossValidation(spark, tables_dir).predictions(model)

    job.__name__ = f"classify_{model}_cv"
    job.__doc__ = f"Out-of-fold predictions of the {model} preset over ten stratified folds."
    return job


classify_logistic_cv = _cv_predictions("logistic")
classify_tree_cv = _cv_predictions("tree")
classify_forest_cv = _cv_predictions("forest")
classify_gbm_cv = _cv_predictions("gbm")
classify_gbt_deep_cv = _cv_predictions("gbt_deep")
classify_gbt_histogram_cv = _cv_predictions("gbt_histogram")
classify_gbt_slow_rate_cv = _cv_predictions("gbt_slow_rate")


def knn_cv_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold exact 5-nearest-neighbour votes over the stratified folds."""
    return CrossValidation(spark, tables_dir).predictions("knn")


def approx_knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-fold 5-nearest-neighbour votes among neighbours in projection only."""
    return CrossValidation(spark, tables_dir).predictions("knn_approx")


def knn_cv_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-fold mean of each metric of the 5-NN vote (folds with a NULL AUC skipped)."""
    per_fold = CrossValidation(spark, tables_dir).fold_metrics("knn")
    return per_fold.groupBy("metric").agg(F.avg("value").alias("value"))


def _all_fold_metrics(cv: CrossValidation) -> DataFrame:
    """Per-fold metrics of every preset. The presets are fitted concurrently (each
    also fits its folds concurrently), so quick models overlap the long boosted ones."""
    cv.folded()  # written once, before the concurrent fits read it
    with ThreadPoolExecutor(max_workers=len(classifiers.MODEL_NAMES)) as pool:
        list(pool.map(cv.predictions, classifiers.MODEL_NAMES))
    parts = [cv.fold_metrics(m) for m in classifiers.MODEL_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cross_validated_fold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold score of every classifier and metric on the stratified folds."""
    cv = CrossValidation(spark, tables_dir)
    return cv.store.write_table(_all_fold_metrics(cv), f"fold_metrics_{cv.tag}")


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the eight classifiers: five metrics averaged over ten stratified folds."""
    cv = CrossValidation(spark, tables_dir)
    return cv.store.write_table(leaderboard(_all_fold_metrics(cv)), "leaderboard")


def grouped_cv_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard with folds that keep each player's rows together."""
    cv = CrossValidation(spark, tables_dir, scheme="grouped")
    return cv.store.write_table(leaderboard(_all_fold_metrics(cv)), "grouped_leaderboard")


def full_fit_rows(wide: DataFrame, attrs: list[str]) -> DataFrame:
    """All wide rows with features filled and scaled by all-row statistics."""
    means = column_means(wide, attrs)
    sds = wide.agg(*[F.stddev_pop(q(a)).alias(a) for a in attrs]).first()
    return wide.select(
        *features.WIDE_KEYS,
        binary_label("potential_label", features.POSITIVE_LABEL).alias("label"),
        F.array(
            F.col("position_id").cast("double"),
            *[
                scale_with(q(a), F.lit(means[a]).cast("double"), F.lit(sds[a]).cast("double"))
                for a in attrs
            ],
        ).alias("features"),
    )


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1) fitted on all wide rows."""
    store = Store.for_session(spark, tables_dir)
    wide = write_feature_table(spark, tables_dir, store)
    attrs = features.attribute_columns(wide)
    rows = full_fit_rows(wide, attrs)
    n = rows.count()
    fitted = classifiers.logistic(n).fit(
        rows.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label_d"))
    )
    names = ["intercept", "position_id", *attrs]
    values = [float(fitted.intercept), *[float(v) for v in fitted.coefficients.toArray()]]
    return spark.createDataFrame(list(zip(names, values)), "feature string, coefficient double")
