"""k-nearest-neighbour vote over prepared cross-validation folds, without all pairs.

Every point is projected onto the unit diagonal of the scaled attribute space,
``proj = sum(scaled attributes) / sqrt(p)``. By Cauchy-Schwarz
``|proj(a) - proj(b)| <= ||a - b||``, so two points further apart in projection than
a query's k-th neighbour distance can never be among its neighbours. The search
has two steps, both equi-joins on (model fold, range of the projection):

1. **Radius.** Projections are cut into bins holding about ``bin_rows`` points
   each (approximate quantiles). Each query meets the training points of its own
   and the two adjacent bins; the k-th smallest of those distances is an upper
   bound ``R`` on its true k-th neighbour distance. These candidates alone are the
   approximate search.
2. **Exact band.** The training points are cut into much wider ranges of
   ``cell_rows`` points, and the query is copied to each range within ``R`` of it.
   ``position_id`` is a coordinate orthogonal to the diagonal, so
   ``dpos^2 + dproj^2 <= ||a - b||^2`` narrows the points that it meets there. Every
   true neighbour is within ``R`` in distance, hence in the band; the k best of the
   band are exact.

Spark partitions the work: queries and training rows are co-grouped by (model
fold, range, query block, candidate block), blocks splitting crowded ranges so no
task holds more than ``block_rows`` rows of a side. Inside a task, matrix products
give the squared distances of a few hundred queries at a time up to rounding errors;
only pairs that could count within those errors are computed exactly, and each
query keeps its k nearest (plus near-ties); no pair beyond them becomes a row. The
per-query top k over all blocks is a ``row_number`` window in Spark, on distances
rounded to 9 decimals with ties going to the smaller key.
"""

from __future__ import annotations

import functools
import math
import operator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_K = 5
# Training points of one model fold per projection bin in the radius step.
DEFAULT_BIN_ROWS = 1024
# Training points of one model fold per range in the exact step.
DEFAULT_CELL_ROWS = 100_000
# Rows of either side that one block task holds at most.
DEFAULT_BLOCK_ROWS = 200_000
# Queries and candidates whose distances a task holds at once.
TILE_QUERIES = 512
TILE_CANDIDATES = 8192
DISTANCE_DECIMALS = 9
# Raw distances within this margin of the k-th are kept, so rounding to 9 decimals
# and the key tie-break are decided in Spark, never by the block.
TIE_SLACK = 2e-9
# Error of a squared distance from a matrix product, relative to the squared lengths of its points.
PRODUCT_ERROR = 1e-12


def _projection(features: Column, n_attrs: int) -> Column:
    """Sum of the scaled attributes (elements 2.. of the feature array) over sqrt(p)."""
    total = functools.reduce(operator.add, [F.get(features, i) for i in range(1, n_attrs + 1)], F.lit(0.0))
    return total / F.lit(math.sqrt(max(n_attrs, 1)))


def _top_k(pairs: DataFrame, query_keys: list[str], cand_keys: list[str], k: int) -> DataFrame:
    order = [F.col("dist"), *[F.col(c) for c in cand_keys]]
    w = Window.partitionBy(*query_keys).orderBy(*order)
    return pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _vote(neighbours: DataFrame, query_keys: list[str]) -> DataFrame:
    return neighbours.groupBy(*query_keys).agg(
        (F.sum("c_label") / F.count(F.lit(1))).alias("score")
    )


def _sides(prepared: DataFrame, keys: list[str], n_attrs: int) -> tuple[DataFrame, DataFrame]:
    with_proj = prepared.withColumn("proj", _projection(F.col("features"), n_attrs))
    # Both sides come from one table; fresh model-fold columns keep their joins and
    # co-groups unambiguous.
    queries = with_proj.where(F.col("is_test")).select(
        *[F.col(c).alias(f"q_{c}") for c in keys],
        F.col("fold").alias("q_fold"),
        F.col("label").alias("q_label"),
        (F.col("model_fold") + F.lit(0)).alias("model_fold"),
        F.col("features").alias("q_features"),
        F.col("proj").alias("q_proj"),
    )
    train = with_proj.where(~F.col("is_test")).select(
        *[F.col(c).alias(f"c_{c}") for c in keys],
        F.col("label").alias("c_label"),
        (F.col("model_fold") + F.lit(0)).alias("model_fold"),
        F.col("features").alias("c_features"),
        F.col("proj").alias("c_proj"),
    )
    return queries, train


def _quantile_bins(train: DataFrame, n_train: int, bin_rows: int, n_views: int = 1) -> list[float]:
    """Cut points of the projection so each bin holds about ``bin_rows`` training
    rows of each of the ``n_views`` model folds."""
    n_bins = max(1, (n_train // max(n_views, 1)) // max(bin_rows, 1))
    if n_bins == 1:
        return []
    probs = [i / n_bins for i in range(1, n_bins)]
    cuts = train.approxQuantile("c_proj", probs, 1.0 / (4 * n_bins))
    return sorted(set(cuts))


def _with_range(df: DataFrame, x: Column, cuts: list[float], name: str) -> DataFrame:
    """Add the index of the range holding ``x``: how many cuts are at or below it."""
    if not cuts:
        return df.withColumn(name, F.lit(0))
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_x", outputCol=name, handleInvalid="keep")
    return ranges.transform(df.withColumn("_x", x)).withColumn(name, F.col(name).cast("int")).drop("_x")


_PANDAS_TYPES = {
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.DoubleType: "float64",
    T.StringType: "object",
}


def _nearest_only(query: np.ndarray, candidate: np.ndarray, dist: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k nearest pairs and near-ties; of equal distances, the k smallest candidates at most."""
    order = np.lexsort((candidate, dist, query))
    query, candidate, dist = query[order], candidate[order], dist[order]
    place = np.arange(len(query))
    first = np.append(True, query[1:] != query[:-1])[: len(query)]
    start = np.maximum.accumulate(np.where(first, place, 0))
    kth = np.minimum(start + k - 1, len(query) - 1)
    limit = np.where(query[kth] == query, dist[kth] + TIE_SLACK, np.inf)
    first[1:] |= dist[1:] != dist[:-1]
    tied = place - np.maximum.accumulate(np.where(first, place, 0))
    kept = (dist <= limit) & (tied < k)
    return query[kept], candidate[kept], dist[kept]


def nearest_pairs(queries: np.ndarray, candidates: np.ndarray, radius: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, candidate, distance) of each query's k nearest candidates within its radius, and near-ties.

    Squares are summed feature by feature from 0.0, in the same order as the row-wise
    Spark expression would, so the distances agree bit for bit.
    """
    scale = math.sqrt(max(queries.shape[1] - 1, 1))
    q_proj, c_proj = queries[:, 1:].sum(axis=1) / scale, candidates[:, 1:].sum(axis=1) / scale
    q_square, c_square = (queries**2).sum(axis=1), (candidates**2).sum(axis=1)
    margin = PRODUCT_ERROR * (q_square.max() + c_square.max()) + TIE_SLACK
    by_proj = np.lexsort((c_proj, candidates[:, 0]))
    positions, starts = np.unique(candidates[by_proj, 0], return_index=True)
    groups = list(zip(positions, np.split(by_proj, starts[1:]), strict=True))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    order = np.lexsort((q_proj, queries[:, 0]))
    changes = np.flatnonzero(np.diff(queries[order, 0])) + 1
    for same_position in np.split(order, changes):
        for at in range(0, len(same_position), TILE_QUERIES):
            rows = same_position[at : at + TILE_QUERIES]
            # Squared distance beyond which a candidate can't be among the k nearest.
            bound = (radius[rows] + TIE_SLACK) ** 2
            own = queries[rows[0], 0]
            near = []
            for position, group in sorted(groups, key=lambda g: abs(g[0] - own)):
                left = bound.max() + margin - (position - own) ** 2
                if left < 0:
                    break
                reach = math.sqrt(left) + TIE_SLACK
                ends = [q_proj[rows[0]] - reach, q_proj[rows[-1]] + reach]
                low, high = np.searchsorted(c_proj[group], ends)
                for start in range(low, high, TILE_CANDIDATES):
                    part = group[start : min(start + TILE_CANDIDATES, high)]
                    square = queries[rows] @ (-2 * candidates[part].T) + q_square[rows, None] + c_square[part]
                    if np.isinf(radius[rows]).any() and len(part) >= k:
                        kth = np.sqrt(np.maximum(np.partition(square, k - 1, axis=1)[:, k - 1], 0) + margin)
                        bound = np.minimum(bound, (kth + TIE_SLACK) ** 2)
                    query, candidate = np.nonzero(square <= bound[:, None] + margin)
                    query, candidate = rows[query], part[candidate]
                    total = np.zeros(len(query))
                    for j in range(queries.shape[1]):
                        gap = queries[query, j] - candidates[candidate, j]
                        total += gap * gap
                    near.append(_nearest_only(query, candidate, np.sqrt(total), k))
            if near:
                found.append(_nearest_only(*(np.concatenate(side) for side in zip(*near, strict=True)), k))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def _block_function(q_keys: list[str], c_keys: list[str], k: int, with_radius: bool, schema: T.StructType):
    """The nearest candidates of one block's queries; Spark rounds distances and breaks ties afterwards."""
    columns = [*q_keys, *c_keys, "raw_dist", "c_label"]
    dtypes = {f.name: _PANDAS_TYPES.get(type(f.dataType), "object") for f in schema.fields}

    def nearest(qdf, cdf):
        if qdf.empty or cdf.empty:
            return pd.DataFrame({c: pd.Series([], dtype=dtypes[c]) for c in columns})
        # In key order, the smaller of two equally distant candidates has the smaller key.
        cdf = cdf.sort_values(c_keys, na_position="first", ignore_index=True)
        radius = qdf["radius"].to_numpy() if with_radius else np.full(len(qdf), np.inf)
        qi, ci, dist = nearest_pairs(np.stack(qdf["q_features"]), np.stack(cdf["c_features"]), radius, k)
        out = {c: qdf[c].to_numpy()[qi] for c in q_keys}
        out.update({c: cdf[c].to_numpy()[ci] for c in c_keys})
        out["raw_dist"] = dist
        out["c_label"] = cdf["c_label"].to_numpy()[ci]
        return pd.DataFrame({c: pd.Series(out[c]).astype(dtypes[c]) for c in columns})

    return nearest


def _nearest_in_cells(
    queries: DataFrame,
    train: DataFrame,
    cell_cols: list[str],
    keys: list[str],
    k: int,
    block_rows: int,
    with_radius: bool,
) -> DataFrame:
    """Candidate neighbours of each query among the training rows sharing a cell.

    ``queries`` carry one row per cell they visit, ``train`` one row per row. Spark
    co-groups both sides by (model fold, cell, query block, candidate block); the
    blocks split a crowded cell so that no task holds more than ``block_rows`` rows
    of either side, whatever the skew between cells.
    """
    group = ["model_fold", *cell_cols]
    q_max = queries.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    c_max = train.groupBy(*group).count().agg(F.max("count")).first()[0] or 0
    q_blocks = max(1, -(-q_max // block_rows))
    c_blocks = max(1, -(-c_max // block_rows))
    q_keys = [f"q_{c}" for c in keys]
    c_keys = [f"c_{c}" for c in keys]
    # Group keys must have one type on both sides, or equal keys hash apart.
    q_side = queries.withColumn(
        "q_block", F.pmod(F.xxhash64(*q_keys), F.lit(q_blocks)).cast("int")
    ).withColumn("c_block", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))))
    c_side = train.withColumn(
        "c_block", F.pmod(F.xxhash64(*c_keys), F.lit(c_blocks)).cast("int")
    ).withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))))
    for cell in cell_cols:
        q_side = q_side.withColumn(cell, F.col(cell).cast("long"))
        c_side = c_side.withColumn(cell, F.col(cell).cast("long"))
    blocks = [*group, "q_block", "c_block"]
    q_cols = [*blocks, *q_keys, "q_features", *(["radius"] if with_radius else [])]
    c_cols = [*blocks, *c_keys, "c_features", "c_label"]
    fields = [T.StructField(c, queries.schema[c].dataType) for c in q_keys]
    fields += [T.StructField(c, train.schema[c].dataType) for c in c_keys]
    fields += [T.StructField("raw_dist", T.DoubleType()), T.StructField("c_label", train.schema["c_label"].dataType)]
    found = (
        q_side.select(*q_cols)
        .groupBy(*blocks)
        .cogroup(c_side.select(*c_cols).groupBy(*blocks))
        .applyInPandas(_block_function(q_keys, c_keys, k, with_radius, T.StructType(fields)), T.StructType(fields))
    )
    return found.withColumn("dist", F.round("raw_dist", DISTANCE_DECIMALS))


def knn_predictions(
    prepared: DataFrame,
    keys: list[str],
    n_attrs: int,
    k: int = DEFAULT_K,
    exact: bool = True,
    bin_rows: int = DEFAULT_BIN_ROWS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    cell_rows: int = DEFAULT_CELL_ROWS,
) -> DataFrame:
    """Out-of-fold k-NN predictions: (keys..., fold, label, score, prediction).

    ``prepared`` comes from ``crossval.prepare_folds``. With ``exact=False`` only the
    radius step runs (approximate neighbours from adjacent projection bins).
    """
    queries, train = _sides(prepared, keys, n_attrs)
    n_train = train.count()
    n_views = train.select("model_fold").distinct().count()
    cuts = _quantile_bins(train, n_train, bin_rows, n_views)
    query_keys = [f"q_{c}" for c in keys]
    cand_keys = [f"c_{c}" for c in keys]
    q_near = _with_range(queries, F.col("q_proj"), cuts, "bin").withColumn(
        "bin", F.explode(F.sequence(F.col("bin") - 1, F.col("bin") + 1))
    )
    c_near = _with_range(train, F.col("c_proj"), cuts, "bin")
    neighbours = _top_k(
        _nearest_in_cells(q_near, c_near, ["bin"], keys, k, block_rows, with_radius=False),
        query_keys,
        cand_keys,
        k,
    )

    if exact:
        # Fewer than k candidates: no bound from the radius step, search the whole fold.
        radius = neighbours.groupBy(*query_keys).agg(
            F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("radius")
        )
        bounded = queries.join(radius, query_keys, "left").withColumn(
            "radius", F.coalesce("radius", F.lit(math.inf))
        ).persist(StorageLevel.MEMORY_AND_DISK)
        cells = _quantile_bins(train, n_train, cell_rows, n_views)
        reach = F.col("radius") + F.lit(2 * TIE_SLACK)
        q_cells = _with_range(bounded, F.col("q_proj") - reach, cells, "first_cell")
        q_cells = _with_range(q_cells, F.col("q_proj") + reach, cells, "last_cell").withColumn(
            "cell", F.explode(F.sequence("first_cell", "last_cell"))
        )
        c_cells = _with_range(train, F.col("c_proj"), cells, "cell")
        band = _nearest_in_cells(q_cells, c_cells, ["cell"], keys, k, block_rows, with_radius=True)
        neighbours = _top_k(band, query_keys, cand_keys, k)

    votes = _vote(neighbours, query_keys)
    return queries.join(votes, query_keys, "left").select(
        *[F.col(f"q_{c}").alias(c) for c in keys],
        F.col("q_fold").alias("fold"),
        F.col("q_label").cast("int").alias("label"),
        F.coalesce(F.col("score"), F.lit(0.0)).alias("score"),
        (F.coalesce(F.col("score"), F.lit(0.0)) > F.lit(0.5)).cast("int").alias("prediction"),
    )
