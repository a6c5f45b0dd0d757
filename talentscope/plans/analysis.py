"""Analyses of the wide feature table: encodings, scaled views, correlations,
the plain mean-score rule as a baseline classifier, and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentscope.operators import features, folds, metrics, statistics, transforms
from talentscope.operators.transforms import q
from talentscope.plans.features import feature_table_df

# Thresholds at which the mean-score rule is evaluated.
MEAN_SCORE_THRESHOLDS = [50.0, 55.0, 60.0, 65.0]
CV_FOLDS = 10
TOP_PAIRS = 10
FOLD_ORDER = ["player_id", "position_id", "potential_label"]


def _wide(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    wide = feature_table_df(spark, tables_dir)
    return wide, features.attribute_columns(wide)


def encoded_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table's verdict as a number: sorted distinct labels map to 0, 1, ..."""
    wide, _ = _wide(spark, tables_dir)
    encoded = transforms.label_encode(wide.select(*features.WIDE_KEYS), "potential_label", "label")
    return encoded.select("player_id", "position_id", F.col("potential_label").alias("label_text"), "label")


def imputed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide table with each NULL cell replaced by its attribute's mean."""
    wide, attrs = _wide(spark, tables_dir)
    return transforms.impute_mean(wide, attrs)


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide table with each attribute z-scored by its population deviation."""
    wide, attrs = _wide(spark, tables_dir)
    return transforms.standardize(wide, attrs)


def training_rows(wide: DataFrame, attrs: list[str]) -> DataFrame:
    """Keys, 0/1 label and the feature list (position first, then attributes)."""
    names = ["position_id", *attrs]
    return wide.select(
        "player_id",
        "position_id",
        transforms.binary_label("potential_label", features.POSITIVE_LABEL).alias("label"),
        F.array(F.col("position_id").cast("double"), *[q(a) for a in attrs]).alias("features"),
        F.array(*[F.lit(n) for n in names]).alias("feature_names"),
    )


def training_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide table split into a feature list and a 0/1 target."""
    wide, attrs = _wide(spark, tables_dir)
    return training_rows(wide, attrs)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of attribute columns."""
    wide, attrs = _wide(spark, tables_dir)
    return statistics.correlation_matrix(wide, attrs)


def correlation_with_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each attribute with the 0/1 highlighted label."""
    wide, attrs = _wide(spark, tables_dir)
    label = transforms.binary_label("potential_label", features.POSITIVE_LABEL).cast("double")
    return statistics.correlation_with(wide, attrs, label)


def top_correlated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most strongly correlated distinct attribute pairs."""
    matrix = correlation_matrix(spark, tables_dir)
    order = [F.abs("corr").desc(), F.col("attribute_a").asc(), F.col("attribute_b").asc()]
    top = (
        matrix.where((F.col("attribute_a") < F.col("attribute_b")) & F.col("corr").isNotNull())
        .orderBy(*order)
        .limit(TOP_PAIRS)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "attribute_a",
        "attribute_b",
        "corr",
    )


def _mean_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each wide row's plain mean score and 0/1 label (average and highlighted rows)."""
    wide, attrs = _wide(spark, tables_dir)
    return wide.where(F.col("potential_label").isin(features.POSITIVE_LABEL, features.NEGATIVE_LABEL)).select(
        metrics.row_mean(attrs).alias("score"),
        transforms.binary_label("potential_label", features.POSITIVE_LABEL).alias("label"),
    )


def mean_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the mean score separating highlighted from average rows."""
    return metrics.auc(_mean_scores(spark, tables_dir), []).select("auc", "n_pos", "n_neg")


def roc_curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True and false positive rates of the mean-score rule at every score."""
    return metrics.roc_points(_mean_scores(spark, tables_dir))


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall, F1 and accuracy of ``mean score > t`` for t = 50, 55, 60, 65."""
    return metrics.threshold_metrics(_mean_scores(spark, tables_dir), MEAN_SCORE_THRESHOLDS)


def with_stratified_folds(wide: DataFrame, k: int = CV_FOLDS) -> DataFrame:
    return folds.stratified_folds(wide, "potential_label", FOLD_ORDER, k, coarse_key="player_id")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten stratified, unshuffled folds over the wide rows in key order."""
    wide, _ = _wide(spark, tables_dir)
    return with_stratified_folds(wide.select(*features.WIDE_KEYS)).select(*features.WIDE_KEYS, "fold")


def player_grouped_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten folds that never split one player's rows."""
    wide, _ = _wide(spark, tables_dir)
    return folds.grouped_folds(wide.select(*features.WIDE_KEYS), "player_id", CV_FOLDS).select(
        *features.WIDE_KEYS, "fold"
    )


def fold_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per fold and verdict under the stratified folds."""
    return (
        stratified_folds(spark, tables_dir)
        .groupBy("fold", "potential_label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
