"""Exact search for the vectors of largest inner product, by pivot distances.

The index keys every vector by its nearest pivot and its distance from it.  Each
pivot's sorted distances are cut into annuli of about :data:`ANNULUS` vectors.
By the triangle inequality a query can't be nearer to an annulus than their
distances from the pivot differ, which bounds every inner product inside:
``q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2``.

A query visits the annulus of highest bound first, then ever more of them.  It
stops when no annulus left could reach its k-th best score.  Vectors in tight
groups need few visits; those spread evenly over many dimensions need nearly
all, since distances hardly differ there.

Components count as ``floor(256 x)``, and scores are exact integers, held to the
range of 64 bits.  Vectors that are null, or hold a null or non-finite
component, take no part; shorter vectors count as filled up with zeros.  Equal
scores go to the smaller ``vec_id``.  An empty table gives an empty result, and
further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage
from gridiron.sources.tables import read_table

NEIGHBOURS = 5
EVERY = 50  # each vector whose id this divides is a query

ANNULUS = 4_096  # vectors in an annulus, and in a part of a fuller one
MOST_ANNULI = 16_384
MOST_PIVOTS, SAMPLE, ROUNDS = 256, 10_000, 8
BINS = 4_096  # distances told apart, for each pivot
WIDER = 4  # times as many annuli in each further visit
BATCH = 1_024  # queries compared at a time

_EXACT = 2.0 ** 53  # integers below it are exact as doubles
_LONG = 2 ** 63
_MOST = np.finfo(float).max


def dense(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    rows = np.zeros((len(column), width))
    rows[row, np.arange(bounds[0], bounds[-1]) - bounds[row]] = values[bounds[0]:bounds[-1]]
    return np.clip(np.floor(rows), -_MOST, _MOST)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of all rows of integers ``a`` with all of ``b``, as exact longs."""
    with np.errstate(over="ignore", invalid="ignore"):
        size = np.abs(a).sum(axis=1)[:, None] * np.abs(b).max(axis=1, initial=0)
        exact = size < _EXACT
        found = np.where(exact, a @ b.T, 0).astype(np.int64)
    for i, j in zip(*np.nonzero(~exact)):
        value = sum(int(x) * int(y) for x, y in zip(a[i], b[j]))
        found[i, j] = min(max(value, -_LONG), _LONG - 1)
    return found


@dataclass
class Annuli:
    """Pivots, and for each annulus its pivot, least and greatest distance, the
    greatest length of a vector, and its number of parts."""

    pivots: np.ndarray
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    parts: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The greatest inner product that each query may find in each annulus."""
        with np.errstate(over="ignore", invalid="ignore"):
            away = distances(queries, self.pivots)[:, self.pivot]
            gap = np.maximum(np.maximum(away - self.high, self.low - away), 0)
            own = (queries * queries).sum(axis=1)[:, None]
            scale = own + self.length ** 2 + (away + self.high) ** 2
            best = (own + self.length ** 2 - gap ** 2) / 2 + 1e-9 * scale
        return np.where(np.isnan(best), np.inf, best)


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((rows * rows).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1)
                              - 2 * rows @ pivots.T, 0))


def choose_pivots(rows: np.ndarray, k: int) -> np.ndarray:
    """Centres of ``k`` groups of the rows."""
    pivots = rows[np.sort(np.random.default_rng(7).choice(len(rows), k, replace=False))]
    for _ in range(ROUNDS):
        own = distances(rows, pivots).argmin(axis=1)
        n = np.bincount(own, minlength=k)
        sums = np.zeros_like(pivots)
        np.add.at(sums, own, rows)
        pivots = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], pivots)
    return pivots


def _keyed(pivots: np.ndarray, width: int, reach: float) -> Callable:
    """Each vector with its nearest pivot, and its distance in steps of ``reach``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = dense(batch.column("vector"), width)
            away = distances(rows, pivots)
            own = away.argmin(axis=1)
            near = away[np.arange(len(rows)), own]
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "pivot": own.astype(np.int32),
                "distance": near, "bin": np.minimum(np.nan_to_num(near / reach, nan=BINS), BINS - 1).astype(np.int32),
                "length": np.sqrt((rows * rows).sum(axis=1))})
    return run


def build_index(vectors: DataFrame) -> tuple[DataFrame, Annuli, int] | None:
    """``vectors`` (``vec_id, vector``) by annulus and part, what is known of the
    annuli, and the greatest number of components; None if there are no vectors.

    Pivots come from about :data:`SAMPLE` vectors; every vector is indexed.
    """
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return None
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / total)) + 1
    sample = vectors.where(share).select("vector").toArrow()
    sample = sample if sample.num_rows else vectors.select("vector").limit(1).toArrow()
    rows = np.clip(dense(sample.column(0).combine_chunks(), width), -_EXACT, _EXACT)
    full = max(ANNULUS, -(-total // MOST_ANNULI))
    pivots = choose_pivots(rows, min(len(rows), MOST_PIVOTS, -(-total // (4 * full))))
    reach = max(2 * float(distances(rows, pivots).min(axis=1).max()) / BINS, 1e-9)

    keyed = Stage(vectors.mapInArrow(_keyed(pivots, width, reach), "vec_id bigint, vector array<double>, "
                                     "pivot int, distance double, bin int, length double"), "pivot-distances").df
    bins = keyed.groupBy("pivot", "bin").agg(
        F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"),
        F.max("length").alias("length")).orderBy("pivot", "bin").collect()
    annulus_of, annuli, sizes = np.zeros((len(pivots), BINS), np.int32), [], []
    for pivot, number, n, low, high, length in bins:
        if annuli and annuli[-1][0] == pivot and sizes[-1] + n <= full:
            annuli[-1] = (pivot, annuli[-1][1], high, max(annuli[-1][3], length))
            sizes[-1] += n
        else:
            annuli.append((pivot, low, high, length))
            sizes.append(n)
        annulus_of[pivot, number] = len(annuli) - 1
    found = Annuli(pivots, *map(np.array, zip(*annuli)), -(-np.array(sizes) // ANNULUS))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            annulus = annulus_of[batch.column("pivot").to_numpy(), batch.column("bin").to_numpy()]
            part = batch.column("mixed").to_numpy() % found.parts[annulus]
            yield pa.record_batch({"annulus": annulus, "part": part.astype(np.int32),
                                   "vec_id": batch.column("vec_id"), "vector": batch.column("vector")})

    mixed = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)).alias("mixed")
    placed = keyed.select("vec_id", "vector", "pivot", "bin", mixed).mapInArrow(
        place, "annulus int, part int, vec_id bigint, vector array<double>")
    return Stage(placed, "annuli").df, found, width


def _visits(annuli: Annuli, width: int, first: int, last: int) -> Callable:
    """Queries for each part of the annuli ranked ``first`` to ``last`` by bound, as
    long as the bound reaches the query's k-th best score."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                best = annuli.bounds(dense(part.column("vector"), width))
                order = np.argsort(-best, axis=1, kind="stable")[:, first:last]
                least = part.column("least").to_numpy(zero_copy_only=False).astype(float)
                least = np.where(np.isnan(least), -np.inf, least)
                row, rank = np.nonzero(np.take_along_axis(best, order, axis=1) >= least[:, None])
                annulus = order[row, rank]
                count = annuli.parts[annulus]
                row, annulus = np.repeat(row, count), np.repeat(annulus, count)
                number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                yield pa.record_batch({
                    "annulus": annulus.astype(np.int32), "part": number.astype(np.int32),
                    "vec_id": part.column("vec_id").take(row), "vector": part.column("vector").take(row)})
    return run


def best_of(score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest of each row; of equals the first."""
    n = score.shape[1]
    chosen = np.ones(score.shape, bool)
    if n > k:
        chosen = score >= np.partition(score, n - k, axis=1)[:, n - k, None]
        for i in np.flatnonzero(chosen.sum(axis=1) > k):
            chosen[i] = False
            chosen[i, np.argsort(~score[i], kind="stable")[:k]] = True
    return np.nonzero(chosen)


def _compare(width: int, k: int) -> Callable:
    """The ``k`` best of each part for every query that visits it, of rows sorted by
    annulus, part and whether they are queries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, gathered, own = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, batch.num_rows]):
                if lo == hi:
                    continue
                if key != tuple(keys[:2, lo]):
                    key, gathered, own = tuple(keys[:2, lo]), [], None
                if not keys[2, lo]:
                    part = batch.slice(lo, hi - lo)
                    gathered.append((part.column("vec_id").to_numpy(), dense(part.column("vector"), width)))
                    continue
                if own is None:
                    ids, rows = map(np.concatenate, zip(*gathered))
                    order = np.argsort(ids)
                    own = ids[order], rows[order]
                for i in range(lo, hi, BATCH):
                    part = batch.slice(i, min(BATCH, hi - i))
                    asked = part.column("vec_id").to_numpy()
                    score = inner_products(dense(part.column("vector"), width), own[1])
                    row, column = best_of(score, k + 1)
                    other = asked[row] != own[0][column]
                    row, column = row[other], column[other]
                    yield pa.record_batch({"query_id": asked[row], "vec_id": own[0][column], "score": score[row, column]})
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` the ``k`` of
    ``vectors`` with the largest inner product, other than itself.

    Both have a unique ``vec_id`` and an ``embedding``.
    """
    wanted = "query_id bigint, rank int, vec_id bigint, score bigint"
    index = build_index(Stage(usable(vectors), "whole-vectors").df)
    if index is None:
        return vectors.sparkSession.createDataFrame([], wanted)
    rows, annuli, width = index
    queries = Stage(usable(queries).withColumn("vector", F.slice("vector", 1, width)), "queries").df
    keys, first, last = ["annulus", "part"], 0, 1
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = None
    while first < len(annuli.pivot):
        if found is None:
            asked = queries.withColumn("least", F.lit(None).cast("bigint"))
        else:
            least = found.df.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
            asked = queries.join(least, "vec_id", "left")
        visits = Stage(asked.mapInArrow(_visits(annuli, width, first, last), rows.schema), "visits")
        if visits.df.isEmpty():
            break
        visited = rows.join(visits.df.select(keys).distinct(), keys, "left_semi")
        sides = visited.withColumn("asks", F.lit(0)).union(visits.df.withColumn("asks", F.lit(1)))
        scores = (sides.select(*keys, "asks", "vec_id", "vector").repartition(*keys).sortWithinPartitions(*keys, "asks")
                  .mapInArrow(_compare(width, k), "query_id bigint, vec_id bigint, score bigint"))
        if found:
            scores = scores.union(found.df.select("query_id", "vec_id", "score"))
        found = Stage(scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                      .select("query_id", "rank", "vec_id", "score"), "best-scores")
        first, last = last, last * WIDER + 1
    return found.df if found else vectors.sparkSession.createDataFrame([], wanted)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector``, 256 times as long, of the vectors that take part."""
    numbers = F.col("embedding").cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite).select(F.col("vec_id").cast("bigint").alias("vec_id"),
                                        F.transform(numbers, lambda x: x * 256).alias("vector"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The best five of all rows of ``embeddings`` for every 50th of them."""
    vectors = read_table(spark, root, "embeddings", ["vec_id", "embedding"])
    return top_products(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
