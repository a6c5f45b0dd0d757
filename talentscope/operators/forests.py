"""Gini trees without a depth limit, alone or as forests, over cross-validation folds.

Nearly every level of a full tree holds small nodes only, so a tree isn't grown level by level
over the cluster. Spark splits a node on counts that all tasks add up while it has more than
``TASK_ROWS`` rows; each smaller node goes to one task, which grows the rest of its tree. Trees
whose root is small enough share the rows that a task has read. In a cross-validation the held-out
rows go down the trees with the training rows, so no tree is stored. ``fit`` keeps the trees as a
table, a row for each part that a task has grown.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentscope.operators.boosting import feature_rows

#: Training rows of a node that one task grows the rest of a tree from, at most.
TASK_ROWS = 1_000_000
#: Trees that one task grows from the same rows.
TREES_AT_ONCE = 5
BINS = 256
SEED = 47
#: Chances that a row is at most 0, 1, 2, ... times in a bootstrap sample as large as the table.
TIMES_DRAWN = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(12)])


@dataclass(frozen=True)
class ForestParams:
    trees: int
    bootstrap: bool
    every_feature: bool

    def tried(self, width: int) -> int:
        """Features that a split chooses among."""
        return width if self.every_feature else math.ceil(math.sqrt(width))


PRESETS = {
    "tree": ForestParams(trees=1, bootstrap=False, every_feature=True),
    "forest": ForestParams(trees=100, bootstrap=True, every_feature=False),
}


@dataclass
class Top:
    """The upper part of a tree. Node i goes to left[i] up to its cut, else to left[i] + 1; left is 0 at the ends."""

    rows: list[int]
    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    tries: list[int] = field(default_factory=lambda: [0])
    share: list[float | None] = field(default_factory=lambda: [None])

    def large(self, most: int) -> list[int]:
        """Ends with too many rows for a task that may still be split."""
        return [i for i, n in enumerate(self.rows) if n > most and not self.left[i] and self.share[i] is None]

    def split(self, node: int, feature: int, cut: int, sizes: tuple[int, int]) -> None:
        self.feature[node], self.cut[node], self.left[node] = feature, cut, len(self.rows)
        for size in sizes:
            for column, value in zip((self.rows, self.feature, self.cut, self.left, self.tries, self.share), (size, 0, 0, 0, 0, None), strict=True):
                column.append(value)

    def place(self, bins: np.ndarray) -> np.ndarray:
        """The end that each row comes to."""
        feature, cut, left = np.array(self.feature), np.array(self.cut), np.array(self.left)
        node = np.zeros(len(bins), np.int64)
        while len(inner := np.flatnonzero(left[node])):
            at = node[inner]
            node[inner] = left[at] + (bins[inner, feature[at]] > cut[at])
        return node


def row_type(width: int) -> np.dtype:
    return np.dtype([("row", "i8"), ("label", "u1"), ("test", "?"), ("bins", "u1", (width,))])


def times_drawn(rows: np.ndarray, tree: int, params: ForestParams) -> np.ndarray:
    """How often the tree's sample has each row: by a hash of both, so the same in every task; held-out rows never."""
    if not params.bootstrap:
        return (~rows["test"]).astype(np.int64)
    mixed = (rows["row"].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((tree + 1) * 0x632BE59BD9B4E019 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    chance = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.where(rows["test"], 0, np.searchsorted(TIMES_DRAWN, chance, side="right"))


def best_cuts(cell: np.ndarray, count: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each node's best cut by Gini impurity: node, cut, quality (-1 if it has one bin only).

    cell is node * BINS + bin, ascending; count and ones are its rows and those of label 1.
    """
    node = cell // BINS
    start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    length = np.diff(np.append(start, len(node)))
    sides = []
    for values in (count, ones):
        running = np.cumsum(values)
        before = np.repeat(running[start] - values[start], length)
        whole = np.repeat(np.add.reduceat(values, start), length)
        sides.append((running - before, whole - (running - before)))
    (left, right), (left_ones, right_ones) = sides
    quality = (left_ones**2 + (left - left_ones) ** 2) / left + (right_ones**2 + (right - right_ones) ** 2) / np.maximum(right, 1)
    quality = np.where(right > 0, quality, -1.0)
    best = np.maximum.reduceat(quality, start)
    hits = np.flatnonzero(quality == np.repeat(best, length))
    first = hits[np.searchsorted(hits, start)]
    return node[start], cell[first] % BINS, best


def _descend(level: tuple[np.ndarray, ...], bins: np.ndarray, width: int, at: np.ndarray, node: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Send rows at down one level: those in a leaf get its share, the others and their new nodes are returned."""
    split, feature, cut, value = level
    ends = ~split[node]
    share[at[ends]] = value[node[ends]]
    at, node = at[~ends], node[~ends]
    return at, 2 * (np.cumsum(split) - 1)[node] + (bins.take(at * width + feature[node]) > cut[node])


def tree_shares(levels: list[tuple[np.ndarray, ...]], bins: np.ndarray) -> np.ndarray:
    """The share of label 1 in each row's leaf of a grown tree."""
    at, node, share = np.arange(len(bins)), np.zeros(len(bins), np.int64), np.zeros(len(bins))
    flat, width = bins.ravel(), bins.shape[1]
    for level in levels:
        at, node = _descend(level, flat, width, at, node, share)
    return share


def leaf_shares(rows: np.ndarray, times: np.ndarray, tried: int, draw: np.random.Generator, levels: list | None = None) -> np.ndarray:
    """The share of label 1 in each row's leaf of a tree that is grown from the rows as often as drawn.

    A node is split until it is pure or its rows are equal. Where none of the tried features can
    split it, further ones are tried in turn. The tree is added to levels: for each level whether its
    nodes are split, by which feature and cut, and their shares of label 1.
    """
    label, width, share = rows["label"].astype(np.int64), rows["bins"].shape[1], np.zeros(len(rows))
    bins = rows["bins"].ravel()  # taken from by place, which is faster than by row and column
    at, node, nodes = np.arange(len(rows)), np.zeros(len(rows), np.int64), 1
    packed = times << 1 | label
    while len(at):
        total = np.bincount(node, times[at], nodes)
        ones = np.bincount(node, times[at] * label[at], nodes)
        order = np.broadcast_to(np.arange(width), (nodes, width)) if tried >= width else draw.random((nodes, width)).argsort(axis=1)
        best, feature, cut = np.full(nodes, -1.0), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        learning = np.flatnonzero((times[at] > 0) & ((ones > 0) & (ones < total))[node])
        for place in range(width):
            if place >= tried:
                learning = learning[best[node[learning]] < 0]
            if not len(learning):
                break
            own, row = node[learning], at[learning]
            cells = own * BINS
            cells += bins.take(row * width + order[:, place].take(own))
            cells <<= 8
            cells |= packed.take(row)
            cells.sort()
            cell, number = cells >> 8, cells >> 1 & 127
            start = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
            found, at_bin, quality = best_cuts(cell[start], np.add.reduceat(number, start), np.add.reduceat(number * (cells & 1), start))
            better = quality > best[found]
            found = found[better]
            best[found], cut[found], feature[found] = quality[better], at_bin[better], order[found, place]
        split = best >= 0
        level = split, feature.astype(np.uint16), cut.astype(np.uint8), ones / np.maximum(total, 1)
        if levels is not None:
            levels.append(level)
        at, node = _descend(level, bins, width, at, node, share)
        nodes = 2 * int(split.sum())
    return share


def _features_at(tree: int, node: int, tries: int, tried: int, width: int) -> np.ndarray:
    """The features that a large node is to be split by."""
    order = np.arange(width) if tried >= width else np.random.default_rng([SEED, tree, node]).permutation(width)
    return order[tries * tried : (tries + 1) * tried]


def _split_large(blocks: DataFrame, tops: dict[tuple[int, int], Top], params: ForestParams, width: int, task_rows: int) -> None:
    """Split all nodes that are too large for a task, one level at a time, on counts that Spark adds up."""
    tried, dtype = params.tried(width), row_type(width)
    while large := {key: nodes for key, top in tops.items() if (nodes := top.large(task_rows))}:
        asked = [(*key, node) for key, nodes in large.items() for node in nodes]
        number = {key: i for i, key in enumerate(asked)}
        spread = blocks.sparkSession.sparkContext.broadcast((tops, large, number))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tops, large, number = spread.value
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for fold, block in zip(batch.column("fold").to_pylist(), batch.column("block"), strict=True):
                    rows = np.frombuffer(block.as_buffer(), dtype)
                    for (_, tree), nodes in ((key, nodes) for key, nodes in large.items() if key[0] == fold):
                        top, times = tops[fold, tree], times_drawn(rows, tree, params)
                        place = top.place(rows["bins"])
                        for node in nodes:
                            own = np.flatnonzero((place == node) & (times > 0))
                            features = _features_at(tree, node, top.tries[node], tried, width)
                            cell = (rows["bins"][own][:, features] + np.arange(len(features)) * BINS) * 2 + rows["label"][own, None]
                            held = np.bincount(cell.ravel(), np.repeat(times[own], len(features)), len(features) * BINS * 2)
                            key = number[fold, tree, node]
                            sums[key] = sums.get(key, 0) + held.astype(np.int64)
            for key, held in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([key], pa.int32()), pa.array([held.tobytes()])], names=["asked", "counts"])

        def choose(parts: pa.Table) -> pa.Table:
            held = sum(np.frombuffer(part.as_buffer(), np.int64) for part in parts.column("counts")).reshape(-1, 2)
            count, cell = held.sum(axis=1), np.flatnonzero(held.sum(axis=1))
            place, cut, quality = best_cuts(cell, count[cell], held[cell, 1])
            best = int(np.argmax(quality))
            own = slice(place[best] * BINS, (place[best] + 1) * BINS)
            left = int(count[own][: cut[best] + 1].sum())
            found = [parts.column("asked")[0].as_py(), int(place[best]), int(cut[best]), float(quality[best]), left, int(count[own].sum()), int(held[own, 1].sum())]
            return pa.table({name: [value] for name, value in zip(("asked", "place", "cut", "quality", "left", "total", "ones"), found, strict=True)})

        counted = blocks.mapInArrow(count, "asked int, counts binary").groupBy("asked")
        for row in counted.applyInArrow(choose, "asked long, place long, cut long, quality double, left long, total long, ones long").collect():
            fold, tree, node = asked[row.asked]
            top = tops[fold, tree]
            if row.ones in (0, row.total):
                top.share[node] = row.ones / row.total
            elif row.quality >= 0:
                feature = int(_features_at(tree, node, top.tries[node], tried, width)[row.place])
                top.split(node, feature, row.cut, (row.left, row.total - row.left))
            else:
                top.tries[node] += 1
                if top.tries[node] * tried >= width:
                    top.share[node] = row.ones / row.total


def _cuts(prepared: DataFrame, width: int) -> dict[int, list[np.ndarray]]:
    """The values between the bins of each feature, by model fold."""
    probabilities = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    columns = [F.percentile_approx(F.get("features", i), probabilities).alias(f"c{i}") for i in range(width)]
    return {row[0]: [np.unique(column) for column in row[1:]] for row in prepared.where(~F.col("is_test")).groupBy("model_fold").agg(*columns).collect()}


def _blocks(prepared: DataFrame, width: int, cuts: dict[int, list[np.ndarray]]) -> DataFrame:
    """fold and block: the rows of a model fold, each feature as the number of its bin."""
    spread = prepared.sparkSession.sparkContext.broadcast(cuts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds, matrix = batch.column("model_fold").to_numpy(), feature_rows(batch.column("features"))
            rows = np.zeros(len(folds), row_type(width))
            rows["row"], rows["label"] = batch.column("row").to_numpy(), batch.column("label").to_numpy()
            rows["test"] = batch.column("is_test").to_numpy(zero_copy_only=False)
            held = [fold for fold in np.unique(folds) if fold in spread.value]
            for fold in held:
                own = np.flatnonzero(folds == fold)
                for i, cut in enumerate(spread.value[fold]):
                    rows["bins"][own, i] = np.searchsorted(cut, matrix[own, i])
            packed = [rows[folds == fold].tobytes() for fold in held]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(packed, pa.binary())], names=["fold", "block"])

    return prepared.select("model_fold", "row", "label", "is_test", "features").mapInArrow(pack, "fold int, block binary")


def _dealt(blocks: DataFrame, width: int, sizes: dict[int, int], params: ForestParams, task_rows: int) -> tuple[list, dict, DataFrame]:
    """What each task grows (fold, trees, their node), the upper parts of large trees, and the tasks' rows."""
    whole = max(sizes.values(), default=0) <= task_rows
    dtype, tops = row_type(width), {}
    if whole:
        parts = [(fold, range(first, min(first + TREES_AT_ONCE, params.trees)), 0) for fold in sizes for first in range(0, params.trees, TREES_AT_ONCE)]
    else:
        tops = {(fold, tree): Top([size]) for fold, size in sizes.items() for tree in range(params.trees)}
        _split_large(blocks, tops, params, width, task_rows)
        parts = [(fold, range(tree, tree + 1), node) for (fold, tree), top in tops.items() for node, left in enumerate(top.left) if not left]
    spread = blocks.sparkSession.sparkContext.broadcast((parts, tops))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tops = spread.value
        for batch in batches:
            for fold, block in zip(batch.column("fold").to_pylist(), batch.column("block"), strict=True):
                rows, tree, place = np.frombuffer(block.as_buffer(), dtype), None, None
                for number, (_, trees, node) in ((i, part) for i, part in enumerate(parts) if part[0] == fold):
                    own = rows
                    if tops:
                        if tree != trees[0]:
                            tree = trees[0]
                            place, used = tops[fold, tree].place(rows["bins"]), rows["test"] | (times_drawn(rows, tree, params) > 0)
                        ended = tops[fold, tree].share[node] is not None
                        own = rows[(place == node) & (rows["test"] if ended else used)]
                    if len(own):
                        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([own.tobytes()])], names=["part", "block"])

    return parts, tops, blocks.mapInArrow(deal, "part int, block binary").repartitionById(max(1, len(parts)), "part")


def held_out_scores(prepared: DataFrame, width: int, sizes: dict[int, int], params: ForestParams, task_rows: int = TASK_ROWS) -> DataFrame:
    """row and score of every held-out row: the mean share of label 1 over the trees of its fold.

    prepared has the columns model_fold, row (a unique number), label, is_test and features;
    sizes has the training rows of each model fold. The session needs a checkpoint folder.
    """
    blocks, dtype, tried = _blocks(prepared, width, _cuts(prepared, width)).checkpoint(), row_type(width), params.tried(width)
    parts, tops, dealt = _dealt(blocks, width, sizes, params, task_rows)
    spread = prepared.sparkSession.sparkContext.broadcast((parts, tops))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, tops = spread.value
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, block in zip(batch.column("part").to_pylist(), batch.column("block"), strict=True):
                rows = np.frombuffer(block.as_py(), dtype)
                fold, trees, node = parts[number]
                if tops and (share := tops[fold, trees[0]].share[node]) is not None:
                    yield pa.RecordBatch.from_arrays([pa.array(rows["row"]), pa.array(np.full(len(rows), share))], names=["row", "shares"])
                else:
                    held.setdefault(number, []).append(rows)
        for number, blocks in held.items():
            rows, (_, trees, node) = np.concatenate(blocks), parts[number]
            total = np.zeros(len(rows))
            for tree in trees:
                times = times_drawn(rows, tree, params)
                used = np.flatnonzero(rows["test"] | (times > 0))
                total[used] += leaf_shares(rows[used], times[used], tried, np.random.default_rng([SEED, tree, node]))
            test = rows["test"]
            yield pa.RecordBatch.from_arrays([pa.array(rows["row"][test]), pa.array(total[test])], names=["row", "shares"])

    shares = dealt.mapInArrow(grow, "row long, shares double")
    # Rounded, as the order of a sum isn't fixed.
    return shares.groupBy("row").agg(F.round(F.sum("shares") / params.trees, 12).alias("score"))


@dataclass(frozen=True)
class Forest:
    """Grown trees: one row of trees (tree, node, levels) for each end of a tree's upper part, in tops if it has one."""

    trees: DataFrame
    count: int
    cuts: dict[int, list[np.ndarray]]
    tops: dict[tuple[int, int], Top]

    def save(self, path: str) -> None:
        """Write the forest under path, which must not exist yet."""
        self.trees.write.parquet(f"{path}/trees")
        rest = bytearray(pickle.dumps((self.count, self.cuts, self.tops)))
        self.trees.sparkSession.createDataFrame([(rest,)], "rest binary").write.parquet(f"{path}/rest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest:
        return cls(spark.read.parquet(f"{path}/trees"), *pickle.loads(spark.read.parquet(f"{path}/rest").first().rest))

    def scores(self, rows: DataFrame, width: int) -> DataFrame:
        """row and score: the mean share of label 1 over the trees; rows has the columns row (a unique number) and features."""
        asked = rows.select(F.lit(0).alias("model_fold"), "row", F.lit(0).alias("label"), F.lit(True).alias("is_test"), "features")
        tops, dtype = self.tops, row_type(width)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tree, node, levels, block in zip(*(batch.column(name) for name in ("tree", "node", "levels", "block")), strict=True):
                    rows = np.frombuffer(block.as_buffer(), dtype)
                    if tops:
                        rows = rows[tops[0, tree.as_py()].place(rows["bins"]) == node.as_py()]
                    shares = tree_shares(pickle.loads(levels.as_buffer()), np.ascontiguousarray(rows["bins"]))
                    yield pa.RecordBatch.from_arrays([pa.array(rows["row"]), pa.array(shares)], names=["row", "shares"])

        pairs = self.trees.crossJoin(_blocks(asked, width, self.cuts).select("block"))
        shares = pairs.mapInArrow(score, "row long, shares double")
        return shares.groupBy("row").agg(F.round(F.sum("shares") / self.count, 12).alias("score"))


def fit(rows: DataFrame, width: int, n_rows: int, params: ForestParams, task_rows: int = TASK_ROWS) -> Forest:
    """Grow the trees on all n_rows rows (columns row, label and features). The session needs a checkpoint folder."""
    train = rows.select(F.lit(0).alias("model_fold"), "row", "label", F.lit(False).alias("is_test"), "features")
    cuts, dtype, tried = _cuts(train, width), row_type(width), params.tried(width)
    parts, tops, dealt = _dealt(_blocks(train, width, cuts).checkpoint(), width, {0: n_rows}, params, task_rows)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for number, block in zip(batch.column("part").to_pylist(), batch.column("block"), strict=True):
                held.setdefault(number, []).append(np.frombuffer(block.as_py(), dtype))
        for number, blocks in held.items():
            rows, (_, trees, node) = np.concatenate(blocks), parts[number]
            for tree in trees:
                times, levels = times_drawn(rows, tree, params), []
                used = np.flatnonzero(times)
                leaf_shares(rows[used], times[used], tried, np.random.default_rng([SEED, tree, node]), levels)
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([node], pa.int32()), pa.array([pickle.dumps(levels)])], names=["tree", "node", "levels"])

    schema = "tree int, node int, levels binary"
    # Nodes that were too large for a task but can't be split are leaves.
    leaf = np.zeros(1, bool), np.zeros(1, np.uint16), np.zeros(1, np.uint8)
    ended = [(tree, node, bytearray(pickle.dumps([(*leaf, np.array([share]))]))) for (_, tree), top in tops.items() for node, share in enumerate(top.share) if share is not None]
    return Forest(dealt.mapInArrow(grow, schema).unionByName(rows.sparkSession.createDataFrame(ended, schema)), params.trees, cuts, tops)
