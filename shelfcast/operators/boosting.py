"""Boosted regression trees for squared loss, grown inside one Spark stage.

A forest of hundreds of small trees is a chain of thousands of steps. As a Spark
job each, their start-up takes longer than their work. Here the rows are binned
and stay in the tasks of one barrier stage. For every level of a tree each task
counts its own rows by node, predictor and bin, the tasks add up their counts,
and all choose the same splits. No task sees another's rows.

Residuals are counted in whole steps of a power of two, fine enough for every
sum to be exact. So the forest does not depend on how rows lie in partitions.

The tasks of a stage run at the same time, so a table of more than one
partition needs a cluster without dynamic allocation.
"""

from __future__ import annotations

import math
import os
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import ship_package
from shelfcast.sources import storage

ROWS_PER_TASK = 100_000
# Bin edges are quantiles of about this many rows, chosen by their hash.
EDGE_ROWS = 200_000
# So many rows are worked on at once, to stay in a processor's cache.
BLOCK_ROWS = 1 << 16
TREE_SCHEMA = (
    "tree int, predictors array<int>, thresholds array<double>, gains array<double>, leaves array<double>"
)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one row each: inner nodes by level, then leaves.

    Rows at or below a node's threshold go left. Leaves include the step size.
    """

    features: tuple[str, ...]
    predictors: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    def importances(self) -> np.ndarray:
        """Share of each predictor in the squared error that all splits removed."""
        gains = np.bincount(self.predictors.ravel(), self.gains.ravel(), len(self.features))
        return gains / (gains.sum() or 1.0)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Sums of the leaves that each row reaches; ``rows`` has a column per predictor."""
        if np.isnan(rows).any():
            raise ValueError("a predictor is NULL or not a number")
        total = np.zeros(len(rows))
        inner = self.predictors.shape[1]
        start = np.arange(len(rows)) * rows.shape[1]
        values = np.ascontiguousarray(rows).ravel()
        for predictors, thresholds, leaves in zip(self.predictors, self.thresholds, self.leaves):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                right = values[start + predictors[node]] > thresholds[node]
                node = 2 * node + 1 + right
            total += leaves[node - inner]
        return total

    def prediction(self, spark: SparkSession) -> Column:
        ship_package(spark)

        @F.pandas_udf("double")
        def predicted(*columns: pd.Series) -> pd.Series:
            return pd.Series(self.predict(np.column_stack([c.to_numpy(np.float64) for c in columns])))

        return predicted(*(F.col(name).cast("double") for name in self.features))

    def save(self, spark: SparkSession, path: str) -> None:
        columns = (self.predictors, self.thresholds, self.gains, self.leaves)
        rows = [(i, *(c.tolist() for c in tree)) for i, tree in enumerate(zip(*columns))]
        storage.write_new(spark.createDataFrame(rows, TREE_SCHEMA).coalesce(1), path)


def load(spark: SparkSession, path: str, features: list[str]) -> Forest:
    return _forest(spark.read.parquet(path), features)


def _forest(trees: DataFrame, features) -> Forest:
    rows = sorted(trees.collect(), key=lambda row: row["tree"])
    return Forest(tuple(features), *(np.array([r[i] for r in rows]) for i in range(1, 5)))


def bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """At most ``bins - 1`` edges halfway between neighbouring values, at even quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    if len(distinct) > bins:
        wanted = np.arange(1, bins) * (len(values) / bins)
        below = np.unique(np.searchsorted(np.cumsum(counts), wanted))
        below = below[below < len(distinct) - 1]
    else:
        below = np.arange(len(distinct) - 1)
    return (distinct[below] + distinct[below + 1]) / 2


def _adder(folder: str | None) -> Callable[[np.ndarray], np.ndarray]:
    """A function that adds up an array over all tasks of the stage.

    Spark's own exchange between tasks takes a second each time, so the arrays
    go through files in the shared folder where tasks can open it. A task's file
    is read by all before any of them shares the next but one.
    """
    context = BarrierTaskContext.get()
    me, tasks = context.partitionId(), len(context.getTaskInfos())
    attempt = context.allGather(uuid.uuid4().hex)[0]
    if folder is None:
        return lambda array: sum(
            np.frombuffer(bytes.fromhex(text)).reshape(array.shape)
            for text in context.allGather(array.tobytes().hex())
        )
    os.makedirs(folder, exist_ok=True)
    step = 0

    def name(at: int, task: int) -> str:
        return f"{folder}/{attempt}-{at}-{task}"

    def read(path: str) -> np.ndarray:
        while not os.path.exists(path):
            time.sleep(0.0005)
        return np.fromfile(path)

    def add(array: np.ndarray) -> np.ndarray:
        nonlocal step
        step += 1
        array.tofile(f"{name(step, me)}.new")
        os.rename(f"{name(step, me)}.new", name(step, me))
        total = sum(read(name(step, task)) for task in range(tasks))
        if step > 1:
            os.remove(name(step - 1, me))
        return total.reshape(array.shape)

    return add


def _best_splits(counts: np.ndarray, sums: np.ndarray, least: int):
    """Per node (predictor, last bin on the left, gain, rows and sums of both sides)."""
    nodes, _, bins = counts.shape
    left, left_sum = counts.cumsum(2), sums.cumsum(2)
    n, total = left[:, :1, -1:], left_sum[:, :1, -1:]
    right, right_sum = n - left, total - left_sum
    apart = left_sum / np.maximum(left, 1) - right_sum / np.maximum(right, 1)
    gain = apart**2 * left * right / np.maximum(n, 1)
    gain[(left < max(least, 1)) | (right < max(least, 1))] = 0
    best = gain.reshape(nodes, -1).argmax(1)
    predictor, last = best // bins, best % bins
    at = (np.arange(nodes), predictor, last)
    gains = gain[at]
    whole = gains <= 0  # no split: every row goes left
    n, total = n.ravel(), total.ravel()
    rows = np.column_stack([np.where(whole, n, left[at]), np.where(whole, 0, right[at])])
    both = np.column_stack([np.where(whole, total, left_sum[at]), np.where(whole, 0, right_sum[at])])
    return np.where(whole, 0, predictor), np.where(whole, bins, last), gains, rows, both


def _block_sums(codes: np.ndarray, steps: np.ndarray, at: np.ndarray | None, own: np.ndarray) -> None:
    """Add the rows of a block to the counts and sums of ``own``, by predictor, node and bin.

    ``at`` is the first cell of each row's node, or negative where a row isn't
    counted; without it all rows belong to the first node.
    """
    cells = own.shape[2]
    rows = None
    if at is not None:
        rows = np.flatnonzero(at >= 0)
        at, steps = at.take(rows), steps.take(rows)
    for i, code in enumerate(codes):
        cell = code if rows is None else at + code.take(rows)
        own[0, i] += np.bincount(cell, minlength=cells)
        own[1, i] += np.bincount(cell, steps, cells)


def _grow(codes: np.ndarray, label: np.ndarray, edges: list[np.ndarray], params,
          add: Callable[[np.ndarray], np.ndarray], seed: int) -> Iterator[tuple]:
    """The trees, one by one, from this task's binned rows and everybody's sums.

    Rows are worked on in blocks that fit a processor's cache.
    """
    width, size = codes.shape
    bins = max(map(len, edges)) + 1
    kind = np.uint8 if bins <= 256 else np.uint16
    blocks = [slice(start, min(start + BLOCK_ROWS, size)) for start in range(0, size, BLOCK_ROWS)]
    coded = [np.ascontiguousarray(codes[:, block], kind) for block in blocks]
    row = np.arange(BLOCK_ROWS)
    limits = np.full((width, bins + 1), np.inf)
    for i, edge in enumerate(edges):
        limits[i, : len(edge)] = edge
    # Squared errors only shrink, which bounds every later sum of residuals.
    n, squares = add(np.array([size, np.square(label).sum()]))
    unit = 2.0 ** (math.ceil(math.log2(math.sqrt(n * squares) or 1.0)) - 50)
    random = np.random.default_rng(seed)
    residual = label.copy()
    node = np.zeros(size, dtype=np.int64)

    def move(k: int, predictor: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Send the rows of a block to the next level; returns their nodes there."""
        here, values = node[blocks[k]], coded[k]
        value = values.ravel().take((predictor * values.shape[1]).take(here) + row[: len(here)])
        right = value > last.take(here)
        here *= 2
        here += right
        return here

    for tree in range(params.max_iter):
        steps = np.rint(residual / unit)
        left_out = random.random(size) >= params.subsampling_rate if params.subsampling_rate < 1 else None
        node[:] = 0
        counted = np.zeros(1, dtype=np.int64)  # nodes whose rows are counted, one of each pair
        counts = sums = None
        grown = []
        for depth in range(params.max_depth):
            first_cell = np.full(2**depth, -1)
            first_cell[counted] = np.arange(len(counted)) * bins
            own = np.zeros((2, width, len(counted) * bins))
            for k, block in enumerate(blocks):
                at = None
                if depth:
                    at = first_cell.take(move(k, predictor, last))
                if left_out is not None:
                    at = np.where(left_out[block], -1, 0 if at is None else at)
                _block_sums(coded[k], steps[block], at, own)
            found = add(np.ascontiguousarray(own.reshape(2, width, -1, bins).swapaxes(1, 2)))
            if depth:
                whole = np.repeat(np.stack([counts, sums]), 2, axis=1)
                whole[:, counted ^ 1] -= found
                whole[:, counted] = found
                found = whole
            counts, sums = found
            predictor, last, gains, sides, totals = _best_splits(
                counts, sums, params.min_instances_per_node
            )
            grown.append((predictor, limits[predictor, last], gains * unit**2))
            counted = 2 * np.arange(2**depth) + (sides[:, 1] < sides[:, 0])
        # The first tree fits the labels; later ones take a step along the gradient.
        rate = 2 * params.step_size if tree else 1.0
        leaves = rate * unit * (totals / np.maximum(sides, 1)).ravel()
        for k, block in enumerate(blocks):
            residual[block] -= leaves.take(move(k, predictor, last))
        yield (tree, *(np.concatenate(part).tolist() for part in zip(*grown)), leaves.tolist())


def fit(train: DataFrame, features, label: str, params, rows_per_task: int = ROWS_PER_TASK) -> Forest:
    """Fit a forest to all rows of ``train``; predictors and label must be numbers."""
    spark = train.sparkSession
    ship_package(spark)
    features = list(features)
    rows = train.select(*(F.col(c).cast("double") for c in (*features, label)))
    size = rows.count()
    if not size:
        raise ValueError("no rows to fit")
    every = math.ceil(size / EDGE_ROWS)
    sample = rows.where(F.pmod(F.xxhash64(*features), F.lit(every)) == 0).select(*features).toPandas()
    edges = [bin_edges(sample[name].dropna().to_numpy(), params.max_bins) for name in features]
    tasks = min(math.ceil(size / rows_per_task), spark.sparkContext.defaultParallelism)

    shared = storage.fresh_location(spark, "forests")
    fs, path = storage.hadoop_path(spark, shared)
    uri = fs.makeQualified(path).toUri()
    folder = uri.getPath() if uri.getScheme() == "file" else None

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, labels = [np.empty((len(features), 0), np.uint16)], [np.empty(0)]
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if any(np.isnan(c).any() for c in columns):
                raise ValueError("a predictor or label is NULL or not a number")
            binned = [np.searchsorted(edge, c) for edge, c in zip(edges, columns)]
            parts.append(np.array(binned, dtype=np.uint16))
            labels.append(columns[-1])
        add, me = (_adder(folder), BarrierTaskContext.get().partitionId()) if tasks > 1 else (np.copy, 0)
        codes, known = np.concatenate(parts, axis=1), np.concatenate(labels)
        trees = list(_grow(codes, known, edges, params, add, params.seed + me))
        if me == 0:
            names = ["tree", "predictors", "thresholds", "gains", "leaves"]
            types = [pa.int32(), pa.list_(pa.int32()), *[pa.list_(pa.float64())] * 3]
            columns = [pa.array(c, t) for c, t in zip(zip(*trees), types)]
            yield pa.RecordBatch.from_arrays(columns, names)

    try:
        grown = rows.repartition(tasks).mapInArrow(grow, TREE_SCHEMA, barrier=tasks > 1)
        return _forest(grown, features)
    finally:
        if tasks > 1 and folder:
            storage.remove_own(spark, shared)
