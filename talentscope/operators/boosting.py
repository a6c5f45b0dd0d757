"""Gradient-boosted trees: one Spark task per model, the whole table scored in parallel.

Cross-validation and tuning fit many models on the same few labelled rows. Each model is
grown inside its own task with numpy histograms, so the fits run side by side and a tree
costs milliseconds. Trees grow best split first, from the log-loss's first and second
derivatives, until they reach their number of leaves or their depth.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A model learns from about this many labelled rows at most, chosen by a hash of the row.
MAX_FIT_ROWS = 100_000
LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    trees: int
    rate: float
    depth: int
    leaves: int
    min_rows: int = 1
    bins: int = 255
    feature_share: float = 1.0
    seed: int = 47


PRESETS = {
    "gbm": BoostingParams(trees=100, rate=0.1, depth=3, leaves=8),
    "gbt_deep": BoostingParams(trees=100, rate=0.3, depth=6, leaves=64),
    "gbt_histogram": BoostingParams(trees=100, rate=0.1, depth=64, leaves=31, min_rows=20),
    "gbt_slow_rate": BoostingParams(trees=1000, rate=0.03, depth=6, leaves=64, bins=254),
}


@dataclass(frozen=True)
class Tree:
    """Node i goes to left[i] where its feature is at most its threshold, else to left[i] + 1; a leaf has left 0."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    def values(self, columns: np.ndarray) -> np.ndarray:
        """The value of each row's leaf; columns has one row per feature."""
        out = np.empty(columns.shape[1])
        reached = {0: np.arange(columns.shape[1])}
        for node, left in enumerate(self.left.tolist()):
            own = reached.pop(node)
            if left:
                goes_right = columns[self.feature[node]].take(own) > self.threshold[node]
                reached[left], reached[left + 1] = own[~goes_right], own[goes_right]
            else:
                out[own] = self.value[node]
        return out


@dataclass(frozen=True)
class Booster:
    base: float
    trees: list[Tree]

    def scores(self, rows: np.ndarray, stages: list[int] | None = None) -> np.ndarray:
        """Probability of class 1 after each number of trees in stages (rows x stages); all trees by default."""
        stages = stages or [len(self.trees)]
        total, out, columns = np.full(len(rows), self.base), [], np.ascontiguousarray(rows.T)
        for number, tree in enumerate(self.trees, 1):
            total = total + tree.values(columns)
            out += [total] * stages.count(number)
        out += [total] * (len(stages) - len(out))
        return 1 / (1 + np.exp(-np.column_stack(out)))


def fit(rows: np.ndarray, labels: np.ndarray, params: BoostingParams) -> Booster:
    """Boost trees on the log-loss; with one class only, the score is constant."""
    n, width = rows.shape
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6) if n else 0.5
    base = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return Booster(base, [])
    cuts = [cut_points(column, params.bins) for column in rows.T]
    size = max(map(len, cuts)) + 1
    # Small numbers, so that the rows of a node stay in the processor's cache.
    binned = np.column_stack([np.searchsorted(cut, column).astype(np.min_scalar_type(size)) for cut, column in zip(cuts, rows.T, strict=True)])
    draw, total, trees = np.random.default_rng(params.seed), np.full(n, base), []
    for _ in range(params.trees):
        chance = 1 / (1 + np.exp(-total))
        used = np.sort(draw.permutation(width)[: max(1, round(params.feature_share * width))])
        tree, leaf = _grow(binned.take(used, axis=1), chance - labels, chance * (1 - chance), size, params)
        feature = used[tree.feature]
        threshold = np.array(
            [cuts[f][int(t)] if left else 0.0 for f, t, left in zip(feature, tree.threshold, tree.left, strict=True)]
        )
        trees.append(Tree(feature, threshold, tree.left, tree.value, tree.gain))
        total = total + tree.value[leaf]
    return Booster(base, trees)


def cut_points(values: np.ndarray, bins: int) -> np.ndarray:
    """At most bins - 1 values that split a column into bins: between distinct values, or at quantiles."""
    distinct = np.unique(values)
    if len(distinct) > bins:
        distinct = np.unique(np.quantile(values, np.linspace(0, 1, bins), method="lower"))
    return (distinct[1:] + distinct[:-1]) / 2


def _grow(binned: np.ndarray, slope: np.ndarray, curve: np.ndarray, size: int, params: BoostingParams) -> tuple[Tree, np.ndarray]:
    """One tree over binned rows, and the leaf of each row."""
    n, width = binned.shape
    # Curves add up to less than one_row, so one sum holds both them and the number of rows.
    one_row = 2.0 ** int(n).bit_length()
    counted = curve + one_row

    def histogram(rows: np.ndarray) -> np.ndarray:
        """Sums of slope and curve, and the number of rows, by feature and bin."""
        sums = np.empty((3, width, size))
        own, own_slope, own_counted = binned.take(rows, axis=0), slope.take(rows), counted.take(rows)
        for feature in range(width):
            bins = own[:, feature].astype(np.intp)
            sums[0, feature] = np.bincount(bins, own_slope, size)
            sums[1, feature] = np.bincount(bins, own_counted, size)
        np.floor(sums[1] / one_row, out=sums[2])
        sums[1] -= sums[2] * one_row
        return sums

    def best_split(sums: np.ndarray) -> tuple[float, int, int]:
        if size < 2:
            return -np.inf, 0, 0
        left = np.cumsum(sums[:, :, :-1], axis=2)
        whole = sums[:, 0].sum(axis=1)
        gain = left[0] ** 2 / (left[1] + LEAF_PENALTY) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + LEAF_PENALTY)
        gain[(left[2] < params.min_rows) | (left[2] > whole[2] - params.min_rows)] = -np.inf
        at = int(np.argmax(gain))
        return (float(gain.flat[at] - whole[0] ** 2 / (whole[1] + LEAF_PENALTY)), *divmod(at, size - 1))

    everything = np.arange(n)
    sums = histogram(everything)
    nodes = [[0, 0, 0, 0.0]]  # feature, bin, left child, gain
    open_ = {0: (everything, sums, 0, best_split(sums))}
    done: dict[int, np.ndarray] = {}
    while open_:
        node = max(open_, key=lambda i: open_[i][3][0])
        rows, sums, depth, (gain, feature, bin_) = open_.pop(node)
        if gain <= 1e-9 or depth >= params.depth or len(open_) + len(done) + 2 > params.leaves:
            done[node] = rows
            continue
        goes_left = binned[rows, feature] <= bin_
        parts = rows[goes_left], rows[~goes_left]
        nodes[node] = [feature, bin_, len(nodes), gain]
        # Children that may not be split need no histogram.
        if depth + 1 < params.depth and len(open_) + len(done) + 3 <= params.leaves:
            smaller = histogram(min(parts, key=len))
            both = (smaller, sums - smaller) if len(parts[0]) <= len(parts[1]) else (sums - smaller, smaller)
            ready = [(part_sums, depth + 1, best_split(part_sums)) for part_sums in both]
        else:
            ready = [(None, depth + 1, (-np.inf, 0, 0))] * 2
        for part, rest in zip(parts, ready, strict=True):
            open_[len(nodes)] = part, *rest
            nodes.append([0, 0, 0, 0.0])
    value, leaf = np.zeros(len(nodes)), np.zeros(n, np.int64)
    for node, rows in done.items():
        value[node] = -params.rate * slope[rows].sum() / (curve[rows].sum() + LEAF_PENALTY)
        leaf[rows] = node
    feature, bin_, left, gain = (np.array(column) for column in zip(*nodes, strict=True))
    return Tree(feature, bin_, left, value, gain), leaf


def fit_models(rows: DataFrame, n_rows: int, params: list[BoostingParams]) -> list[Booster]:
    """Fit one model per entry of params, each in a task of its own.

    rows has the columns task (an index of params), features and label; n_rows is the
    number of rows of the largest task.
    """
    kept = min(1.0, MAX_FIT_ROWS / max(1, n_rows))
    sample = rows.where(F.pmod(F.xxhash64("features"), F.lit(1_000_000)) < kept * 1_000_000)

    def fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        table = table.sort_by([("order", "ascending")])
        task = table.column("task")[0].as_py()
        model = fit(feature_rows(table.column("features")), table.column("label").to_numpy().astype(float), params[task])
        yield pa.RecordBatch.from_arrays([pa.array([task], pa.int32()), pa.array([pickle.dumps(model)])], names=["task", "model"])

    dealt = sample.select(F.col("task").cast("int"), "features", "label", F.xxhash64("features", "label").alias("order"))
    fitted = dealt.repartitionById(len(params), "task").mapInArrow(fit_task, "task int, model binary").collect()
    models = {row["task"]: pickle.loads(row["model"]) for row in fitted}
    return [models.get(task, Booster(0.0, [])) for task in range(len(params))]


def feature_rows(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix; null cells are 0."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    return np.nan_to_num(features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1))


def score_with(rows: DataFrame, models: list[list[Booster]], stages: list[int] | None = None) -> DataFrame:
    """Add `scores`: what each model of models[fold] gives, one after another, at each stage.

    rows has the columns fold and features; features are dropped.
    """
    spread = rows.sparkSession.sparkContext.broadcast(models)
    schema = rows.drop("features").withColumn("scores", F.array(F.lit(0.0))).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, matrix = batch.column("fold").to_numpy(), feature_rows(batch.column("features"))
            width = len(spread.value[0]) * len(stages or [0])
            scores = np.zeros((batch.num_rows, width))
            for number in np.unique(fold):
                own = fold == number
                scores[own] = np.hstack([model.scores(matrix[own], stages) for model in spread.value[number]])
            kept = batch.drop_columns(["features"])
            lists = pa.array(list(scores), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, lists], names=[*kept.schema.names, "scores"])

    return rows.mapInArrow(score, schema)
