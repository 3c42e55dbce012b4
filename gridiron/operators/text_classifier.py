"""Multinomial logistic regression over rows that are lists of hashed features.

Rows are packed once into blocks of NumPy arrays, which stay cached on the
executors.  Each step of the training (L-BFGS) sends the weights to all blocks
and adds up their gradients in a tree; only sums reach the driver, whose size is
that of the weights.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

# Rows packed together: as many as Spark hands to Python at once by default.
BLOCK_ROWS = 10_000
# Longer lists are summed in parts of this length.
PART = 32
# Steps that L-BFGS remembers.
MEMORY = 10


class Lists(NamedTuple):
    """Lists of row numbers of a table, laid out to sum the table's rows list by list."""

    places: list[np.ndarray]  # the kth number of each part that has one, longest parts first
    stands: np.ndarray        # where each part stands in that order
    starts: np.ndarray        # the first part of each list
    filled: np.ndarray        # which lists aren't empty


class Block(NamedTuple):
    labels: np.ndarray
    features: Lists           # each row's features, as often as they occur in it
    rows: Lists               # each feature's rows, likewise
    repeated: np.ndarray      # features that occur more than once in a row
    times: np.ndarray         # and how often


class Weights(NamedTuple):
    features: np.ndarray      # one row per feature, one column per label
    intercepts: np.ndarray


def lay_out(numbers: np.ndarray, lengths: np.ndarray) -> Lists:
    """``numbers`` holds the lists one after the other."""
    numbers = numbers.astype(np.min_scalar_type(numbers.max(initial=0)))
    filled = np.flatnonzero(lengths)
    size = lengths[filled]
    parts = -(-size // PART)
    starts = np.cumsum(parts) - parts
    of = np.repeat(np.arange(len(filled)), parts)
    skipped = PART * (np.arange(len(of)) - starts[of])
    first = (np.cumsum(size) - size)[of] + skipped
    size = np.minimum(PART, size[of] - skipped)
    longest = np.argsort(-size, kind="stable")
    first, size = first[longest], size[longest]
    places = [numbers[first[:np.searchsorted(-size, -k)] + k] for k in range(size.max(initial=0))]
    return Lists(places, np.argsort(longest).astype(np.int32), starts.astype(np.int32), filled.astype(np.int32))


def sum_lists(table: np.ndarray, lists: Lists) -> np.ndarray:
    """The sum of the table's rows in each list that isn't empty."""
    parts = np.zeros((len(lists.stands), table.shape[1]), table.dtype)
    found = np.empty_like(parts)
    for numbers in lists.places:
        # All numbers are in range; this mode writes to `out` without a copy.
        parts[:len(numbers)] += table.take(numbers, axis=0, out=found[:len(numbers)], mode="clip")
    parts = parts[lists.stands]
    return parts if len(parts) == len(lists.filled) else np.add.reduceat(parts, lists.starts, axis=0)


def score(features: Lists, weights: Weights, count: int) -> np.ndarray:
    """Scores of the classes for each of ``count`` rows."""
    scores = np.tile(weights.intercepts, (count, 1))
    scores[features.filled] += sum_lists(weights.features, features)
    return scores


def read_lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, their counts and the number of features of each row."""
    features, counts = batch.column("features"), batch.column("counts")
    return (features.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64),
            np.diff(features.offsets.to_numpy()))


def repeat_features(features: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features as often as they occur, and the number of occurrences in each row."""
    ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(lengths)]
    return np.repeat(features, counts), np.diff(ends, prepend=0)


def pack(labels: np.ndarray, features: np.ndarray, counts: np.ndarray, lengths: np.ndarray, width: int) -> Block:
    more = counts > 1
    repeated, times = features[more], counts[more]
    features, lengths = repeat_features(features, counts, lengths)
    row = np.repeat(np.arange(len(lengths)), lengths)
    by_feature = np.argsort(features, kind="stable")
    return Block(labels.astype(np.int32), lay_out(features, lengths),
                 lay_out(row[by_feature], np.bincount(features, minlength=width)), repeated, times)


def moments(blocks: Iterable[Block], width: int, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each feature: rows that have it, sum of its counts, and of their squares; and the rows of each class."""
    by_feature, by_class = np.zeros((3, width)), np.zeros(classes)
    for block in blocks:
        for features in block.features.places:
            by_feature += np.bincount(features, minlength=width)
        by_feature[0] -= np.bincount(block.repeated, block.times - 1, width)
        by_feature[2] += np.bincount(block.repeated, block.times * (block.times - 1), width)
        by_class += np.bincount(block.labels, minlength=classes)
    return by_feature, by_class


def gradient(blocks: Iterable[Block], weights: Weights) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss of the blocks' rows, and its gradient by feature weights and by intercepts."""
    loss, by_feature, by_class = 0.0, np.zeros(weights.features.shape), np.zeros(weights.intercepts.shape)
    for block in blocks:
        scores = score(block.features, weights, len(block.labels))
        scores -= scores.max(axis=1, keepdims=True)
        rows = np.arange(len(scores))
        own = scores[rows, block.labels]
        np.exp(scores, out=scores)
        total = scores.sum(axis=1)
        loss += float((np.log(total) - own).sum(dtype=np.float64))
        scores *= (1 / total)[:, None]
        scores[rows, block.labels] -= 1
        by_feature[block.rows.filled] += sum_lists(scores, block.rows)
        by_class += scores.sum(axis=0, dtype=np.float64)
    return loss, by_feature, by_class


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, steps: int,
             tolerance: float) -> np.ndarray:
    """L-BFGS with a backtracking line search, for a convex ``loss`` that returns value and gradient.

    It ends after ``steps``, or at a relative gain within ``tolerance``.
    """
    value, slope = loss(x)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if not slope.any():
            break
        way, shares = -slope, []
        for dx, dg in reversed(past):
            shares.append(dx @ way / (dx @ dg))
            way -= shares[-1] * dg
        way *= past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]) if past else 1 / np.linalg.norm(slope)
        for (dx, dg), share in zip(past, reversed(shares)):
            way += (share - dg @ way / (dx @ dg)) * dx
        length, descent = 1.0, way @ slope
        new_value, new_slope = loss(x + way)
        while new_value > value + 1e-4 * length * descent and length > 1e-6:
            length /= 2
            new_value, new_slope = loss(x + length * way)
        if new_value >= value:
            break
        if length * way @ (new_slope - slope) > 0:
            past = [*past, (length * way, new_slope - slope)][-MEMORY:]
        x, gain, value, slope = x + length * way, value - new_value, new_value, new_slope
        if gain <= tolerance * abs(value):
            break
    return x


def _sum_blocks(blocks: RDD, measure: Callable[[Iterable[Block]], Sequence]) -> list:
    """The sums of what ``measure`` returns for the blocks of each core."""
    return (blocks.coalesce(blocks.context.defaultParallelism).mapPartitions(lambda part: [measure(part)])
            .treeReduce(lambda left, right: [x + y for x, y in zip(left, right)]))


def train(rows: DataFrame, width: int, classes: int, steps: int, penalty: float, min_rows: int = 2,
          tolerance: float = 1e-6) -> Weights:
    """Weights of the features (0 to ``width`` - 1) for each of the classes.

    ``rows`` has a ``label`` (0 to ``classes`` - 1), ``features`` (array<int>) and their
    ``counts`` (array<double>).  Counts are weighted by inverse document frequency, which
    leaves out features of fewer than ``min_rows`` rows, and standardized; ``penalty`` is
    that of the squared weights of standardized features.
    """
    def pack_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                block = pack(part.column("label").to_numpy(), *read_lists(part), width)
                yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})

    packed = rows.select("label", "features", "counts").mapInArrow(pack_rows, "block binary")
    blocks = packed.rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (having, total, squares), frequency = _sum_blocks(blocks, lambda part: moments(part, width, classes))
        count = frequency.sum()
        mean = total / count
        deviation = np.sqrt(np.maximum(squares - count * mean ** 2, 0) / max(count - 1, 1))
        idf = np.where(having >= min_rows, np.log((count + 1) / (having + 1)), 0)
        # Factors of a feature go to its weights, so that the blocks keep plain counts.
        spread = idf * deviation
        scale = np.divide(idf, spread, out=np.zeros(width), where=spread > 0)[:, None]

        def unscaled(x: np.ndarray) -> Weights:
            features = x[:-1] * scale
            return Weights(features, x[-1] - mean @ features)

        def loss(flat: np.ndarray) -> tuple[float, np.ndarray]:
            x = flat.reshape(width + 1, classes)
            weights = blocks.context.broadcast(Weights(*(w.astype(np.float32) for w in unscaled(x))))
            value, by_feature, by_class = _sum_blocks(blocks, lambda part: gradient(part, weights.value))
            weights.destroy()
            slope = np.vstack([(by_feature - np.outer(mean, by_class)) * scale, by_class]) / count
            slope[:-1] += penalty * x[:-1]
            return value / count + penalty / 2 * (x[:-1] ** 2).sum(), slope.ravel()

        start = np.zeros((width + 1, classes))
        start[-1] = np.log(frequency / count)
        return unscaled(minimize(loss, start.ravel(), steps, tolerance).reshape(width + 1, classes))
    finally:
        blocks.unpersist()


def classify(rows: DataFrame, weights: Weights, labels: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the likeliest label in the column ``name``, instead of ``features`` and ``counts``."""
    kept = [c for c in rows.columns if c not in ("features", "counts")]
    shared, names = rows.sparkSession.sparkContext.broadcast(weights), pa.array(labels, pa.string())

    def classify_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                lists = lay_out(*repeat_features(*read_lists(part)))
                best = score(lists, shared.value, part.num_rows).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), names.take(pa.array(best))],
                                                 [*kept, name])

    schema = StructType([rows.schema[c] for c in kept]).add(name, StringType())
    return rows.mapInArrow(classify_rows, schema)
