"""Tuning, explanation, persistence and batch scoring of the leaf-wise boosted model.

``tune_boosted_model`` grid-searches learning rate x trees x feature share by 3-fold
accuracy, refits the winner on all wide rows with its preprocessing, and saves the
preprocessing and trees. The search results and the saved model are named by the feature
table's fingerprint, so explaining, re-estimating and scoring reuse them instead of
searching again.
"""

from __future__ import annotations

import pickle
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentscope.operators import boosting, crossval, features, preprocessing
from talentscope.operators.transforms import binary_label
from talentscope.plans.ingest import scoring_feature_df
from talentscope.plans.modelling import CrossValidation

# Candidate grid, in search order: learning rate, then trees, then feature share.
LEARNING_RATES = [0.01, 0.1]
TREE_COUNTS = [500, 1500]
FEATURE_FRACTIONS = [0.5, 0.7, 1.0]
GRID = [(lr, n, ff) for lr in LEARNING_RATES for n in TREE_COUNTS for ff in FEATURE_FRACTIONS]
SEARCH_FOLDS = 3
RMSE_FOLDS = 5
TOP_FEATURES = 10


def _params(rate: float, trees: int, share: float) -> boosting.BoostingParams:
    return replace(boosting.PRESETS["gbt_histogram"], rate=rate, trees=trees, feature_share=share)


def _search(cv: CrossValidation) -> DataFrame:
    """Mean accuracy of each candidate.

    Candidates that differ only in their number of trees share one fit: the first trees of
    the longer model are the shorter one.
    """
    name = f"tuning_{cv.tag}"
    if cv.store.has_table(name):
        return cv.store.read_table(name)
    folded = cv.folded()
    sizes = crossval.fold_sizes(folded)
    k = max(sizes, default=0) + 1
    fits = [(rate, share) for rate in LEARNING_RATES for share in FEATURE_FRACTIONS]
    prepared = crossval.prepare_folds(folded, cv.attrs, k, features.WIDE_KEYS)
    train = prepared.where(~F.col("is_test")).withColumn("fit", F.explode(F.sequence(F.lit(0), F.lit(len(fits) - 1))))
    models = boosting.fit_models(
        train.select((F.col("fit") * k + F.col("model_fold")).alias("task"), "features", "label"),
        max(sizes.values(), default=0),
        [_params(rate, max(TREE_COUNTS), share) for rate, share in fits for _ in range(k)],
    )
    test = prepared.where("is_test").select("fold", "label", "features")
    scored = boosting.score_with(test, [models[fold::k] for fold in range(k)], TREE_COUNTS)
    right = ((F.col("score") > 0.5).cast("int") == F.col("label")).cast("double")
    per_fold = scored.select("fold", "label", F.posexplode("scores").alias("place", "score")).groupBy("place", "fold")
    means = {r.place: r.mean for r in per_fold.agg(F.avg(right).alias("a")).groupBy("place").agg(F.avg("a").alias("mean")).collect()}
    order = [(rate, trees, share) for rate, share in fits for trees in TREE_COUNTS]
    accuracy = {candidate: means.get(place, 0.0) for place, candidate in enumerate(order)}
    best = max(GRID, key=lambda candidate: (accuracy[candidate], -GRID.index(candidate)))
    table = cv.spark.createDataFrame(
        [(*candidate, accuracy[candidate], candidate == best) for candidate in GRID],
        "learning_rate double, n_trees int, feature_fraction double, mean_accuracy double, is_best boolean",
    )
    return cv.store.write_table(table, name)


def best_params(results: DataFrame) -> tuple[float, int, float]:
    row = results.where("is_best").first()
    return float(row.learning_rate), int(row.n_trees), float(row.feature_fraction)


def _tuned_model(
    spark: SparkSession, tables_dir: str
) -> tuple[PipelineModel, boosting.Booster, list[str], CrossValidation]:
    """The saved preprocessing and boosted trees for the current feature table, searching and fitting if needed."""
    cv = CrossValidation(spark, tables_dir, k=SEARCH_FOLDS)
    results = _search(cv)
    path = cv.store.model_path(f"tuned_boosted_{cv.tag}")
    log = f"tuned_model_{cv.tag}"
    if not cv.store.has_table(log):
        lr, n_trees, ff = best_params(results)
        wide = cv.folded().drop("fold")
        stages = [preprocessing.preprocessor(preprocessing.fitted_statistics(wide, cv.attrs), cv.attrs), preprocessing.assembler(cv.attrs)]
        prepare = PipelineModel(stages)
        prepare.write().overwrite().save(path)
        label = binary_label("potential_label", features.POSITIVE_LABEL).alias("label")
        train = prepare.transform(wide).select(F.lit(0).alias("task"), vector_to_array("features").alias("features"), label)
        (model,) = boosting.fit_models(train, wide.count(), [_params(lr, n_trees, ff)])
        saved = [(path, ",".join(cv.attrs), bytearray(pickle.dumps(model)))]
        cv.store.write_table(spark.createDataFrame(saved, "path string, attributes string, model binary"), log)
    entry = cv.store.read_table(log).first()
    return PipelineModel.load(entry.path), pickle.loads(entry.model), entry.attributes.split(","), cv


def tune_boosted_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search by 3-fold accuracy; refit and save the winner; return the search table."""
    *_, cv = _tuned_model(spark, tables_dir)
    return _search(cv)


def cv_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean over 5 stratified folds of the root-mean-square error of hard predictions
    of the tuned parameters (optimistic: tuning saw the same rows)."""
    *_, tuned = _tuned_model(spark, tables_dir)
    lr, n_trees, ff = best_params(_search(tuned))
    cv = CrossValidation(spark, tables_dir, k=RMSE_FOLDS, wide=tuned.folded().drop("fold"))
    name = f"rmse_predictions_{cv.tag}_{lr}_{n_trees}_{ff}".replace(".", "p")
    if not cv.store.has_table(name):
        preds = crossval.fit_predict_boosted(cv.folded(), cv.attrs, _params(lr, n_trees, ff), features.WIDE_KEYS)
        cv.store.write_table(preds, name)
    preds = cv.store.read_table(name)
    per_fold = preds.groupBy("fold").agg(
        F.sqrt(F.avg(((F.col("label") - F.col("prediction")) ** 2).cast("double"))).alias("rmse")
    )
    return per_fold.agg(F.avg("rmse").alias("rmse"))


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split counts and share of total split gain of each feature of the tuned model."""
    _, model, attrs, _ = _tuned_model(spark, tables_dir)
    names = preprocessing.feature_names(attrs)
    counts, gains = [0] * len(names), [0.0] * len(names)
    for tree in model.trees:
        for feature, gain in zip(tree.feature[tree.left > 0], tree.gain[tree.left > 0], strict=True):
            counts[feature] += 1
            gains[feature] += float(gain)
    total = sum(gains) or 1.0
    rows = [(name, count, gain / total) for name, count, gain in zip(names, counts, gains, strict=True)]
    return spark.createDataFrame(rows, "feature string, split_count long, gain_share double")


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten features the tuned model splits on most."""
    order = [F.col("split_count").desc(), F.col("feature").asc()]
    top = feature_importance(spark, tables_dir).orderBy(*order).limit(TOP_FEATURES)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "feature",
        "split_count",
        "gain_share",
    )


def score_unlabelled_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the uploaded, unlabelled players with the saved tuned model."""
    prepare, model, attrs, cv = _tuned_model(spark, tables_dir)
    rows = preprocessing.align_columns(scoring_feature_df(spark, tables_dir), attrs)
    ready = prepare.transform(rows).select(
        "player_id", "position_id", F.lit(0).alias("fold"), vector_to_array("features").alias("features")
    )
    scored = boosting.score_with(ready, [[model]])
    score = F.col("scores")[0]
    predictions = scored.select(
        "player_id",
        "position_id",
        score.alias("score"),
        F.when(score > 0.5, F.lit(features.POSITIVE_LABEL)).otherwise(F.lit(features.NEGATIVE_LABEL)).alias(
            "predicted_label"
        ),
    )
    return cv.store.write_table(predictions, "player_predictions")
