"""The classifier presets compared on the wide table, as MLlib estimators.

The boosted presets of the comparison are in ``talentscope.operators.boosting``; they are
fitted by the thousand trees, one task per model. ``gbt_histogram`` here is the MLlib
estimator for a single model that is fitted across the cluster. ``knn`` is built from
DataFrame joins in ``talentscope.operators.knn``.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

SEED = 47
# MLlib's deepest tree; deeper trees are not supported.
MAX_TREE_DEPTH = 30

MODEL_NAMES = ["logistic", "knn", "tree", "forest", "gbm", "gbt_deep", "gbt_histogram", "gbt_slow_rate"]

_COMMON = {"featuresCol": "features", "labelCol": "label_d"}


def logistic(n_train: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression minimising ``0.5 |w|^2 + C * sum(log-loss)``.

    MLlib minimises the mean loss plus ``regParam / 2 * |w|^2`` on unstandardised
    coefficients; dividing through by ``C * n`` gives ``regParam = 1 / (C * n)``.
    The intercept is not penalised.
    """
    return LogisticRegression(
        regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=1000,
        tol=1e-12,
        **_COMMON,
    )


def tree() -> DecisionTreeClassifier:
    """One Gini tree grown until leaves are pure or cannot be split."""
    return DecisionTreeClassifier(
        impurity="gini", maxDepth=MAX_TREE_DEPTH, maxBins=256, minInstancesPerNode=1, seed=SEED, **_COMMON
    )


def forest() -> RandomForestClassifier:
    """100 bootstrapped Gini trees without a depth limit, sqrt(p) features per split."""
    return RandomForestClassifier(
        numTrees=100,
        featureSubsetStrategy="sqrt",
        maxDepth=MAX_TREE_DEPTH,
        maxBins=256,
        bootstrap=True,
        impurity="gini",
        seed=SEED,
        **_COMMON,
    )


def gbt_histogram(n_trees: int = 100, learning_rate: float = 0.1, feature_fraction: float = 1.0) -> GBTClassifier:
    """Boosting with small leaves: at most 31 leaves (depth 4 gives at most 16),
    at least 20 rows per leaf, features in at most 255 bins."""
    return GBTClassifier(
        maxIter=n_trees,
        maxDepth=4,
        minInstancesPerNode=20,
        stepSize=learning_rate,
        maxBins=255,
        featureSubsetStrategy=feature_subset(feature_fraction),
        seed=SEED,
        **_COMMON,
    )


def feature_subset(fraction: float) -> str:
    """MLlib's feature-subset string for a share of features; 1.0 means all
    (the string ``"1"`` would mean a single feature)."""
    return "all" if fraction >= 1.0 else repr(float(fraction))


def estimator(name: str, n_train: int):
    """The MLlib estimator of a preset; ``n_train`` sizes the logistic penalty."""
    if name == "logistic":
        return logistic(n_train)
    return {"tree": tree, "forest": forest}[name]()
