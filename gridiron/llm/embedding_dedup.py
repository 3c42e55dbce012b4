"""Near-duplicate embeddings: links of cosine 0.9 or more, found cell by cell.

Spherical k-means assigns vectors to cells.  Vectors are compared with blocked
products in double precision inside a cell only, and yet no link is lost: two
unit vectors of cosine 0.9 are at most 0.447 apart, so if a link crosses the
border between two cells, one of its ends is within half of that of the border.
Vectors that near to a border are compared in the cell beyond it as well, as
visitors.  The better the vectors cluster, the fewer visits there are; vectors
spread evenly over many dimensions visit many cells.

Equal vectors are one row with a number of copies from the start.  A cell's own
vectors are dealt out in blocks, which its visitors stream past, so neither a
large cell nor a large group of copies has to fit a task.  Links are counted
where they are found; only one link for each group and block is passed on to
find connected components.

Vectors that are null, empty, zero, or hold a null or non-finite component link
with nothing, and vectors of different lengths don't link.  An empty table gives
an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.components import components, linked_groups
from gridiron.llm.staging import Stage
from gridiron.llm.textblocks import mix
from gridiron.sources.tables import read_table

COSINE = 0.9
REACH = np.sqrt(2 - 2 * COSINE) / 2 + 1e-9  # farthest that a visitor is from a border

CELL_ROWS = 1_000  # distinct vectors that a cell should have, up to a million of them;
# beyond that there are as many cells as vectors in a cell, which takes the fewest products
SAMPLE, SAMPLE_PER_CELL, ROUNDS = 10_000, 8, 12  # vectors that k-means sees at least, and its iterations
BLOCK = 2_048  # a cell's own vectors in one task
SCORES = 1 << 22  # products of vectors and centres held at a time


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one, shorter ones filled up with zeros."""
    bounds = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype(float)
    length = np.diff(bounds)
    rows = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), length)
    place = np.arange(bounds[0], bounds[-1])
    rows[row, place - np.repeat(bounds[:-1], length)] = values[place]
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@dataclass
class Cells:
    """Centres of length one, and the number of blocks of each cell."""

    centres: np.ndarray
    blocks: np.ndarray

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's own cell, and all cells in which it is compared."""
        score = rows @ self.centres.T
        own = score.argmax(axis=1)
        apart = np.sqrt(np.maximum(2 - 2 * self.centres[own] @ self.centres.T, 1e-12))
        border = (score[np.arange(len(rows)), own][:, None] - score) / apart
        visits = border <= REACH
        visits[np.arange(len(rows)), own] = True
        return own, visits


    def parts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in parts that can be placed at once."""
        size = max(1, min(BLOCK, SCORES // len(self.centres)))
        return (batch.slice(i, size) for i in range(0, batch.num_rows, size))


def cell_count(vectors: int) -> int:
    return min(-(-vectors // CELL_ROWS), isqrt(vectors) + 1)


def spherical_kmeans(rows: np.ndarray, k: int) -> np.ndarray:
    """Centres of length one; each is the mean direction of its rows."""
    pick = np.random.default_rng(7).choice(len(rows), k, replace=False)
    centres = rows[np.sort(pick)]
    for _ in range(ROUNDS):
        size = max(1, SCORES // k)
        own = np.concatenate([(rows[i:i + size] @ centres.T).argmax(axis=1) for i in range(0, len(rows), size)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def block_of(vec_ids: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """A block for each vector, by the hash of its id, as ids may come in steps."""
    return (mix(vec_ids.astype(np.uint64)) % blocks.astype(np.uint64)).astype(np.int64)


_DEALT = "cell int, block int, visitor int, home int, vec_id bigint, copies bigint, visits binary, embedding array<double>"


def _deal(cells: Cells, width: int) -> Callable:
    """Copies of each vector for the blocks in which it is compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cells.parts(batch):
                own, visits = cells.place(unit_rows(part.column("embedding"), width))
                mine = block_of(part.column("vec_id").to_numpy(), cells.blocks[own])
                row, cell = np.nonzero(visits)
                count = cells.blocks[cell]
                row, cell = np.repeat(row, count), np.repeat(cell, count)
                block = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at_home = cell == own[row]
                needed = ~at_home | (block >= mine[row])
                row, cell, block, at_home = row[needed], cell[needed], block[needed], at_home[needed]
                yield pa.record_batch({
                    "cell": cell.astype(np.int32), "block": block.astype(np.int32),
                    "visitor": (~at_home | (block > mine[row])).astype(np.int32), "home": own[row].astype(np.int32),
                    "vec_id": part.column("vec_id").take(row), "copies": part.column("copies").take(row),
                    "visits": pa.array([v.tobytes() for v in np.packbits(visits, axis=1)], pa.binary()).take(row),
                    "embedding": part.column("embedding").take(row)})
    return run


@dataclass
class Block:
    """A cell's own vectors of one block, as they gather, and their links."""

    key: tuple[int, int]
    width: int
    parts: list[tuple] = None
    root: np.ndarray | None = None

    def vectors(self, rows: pa.RecordBatch) -> tuple:
        length = np.diff(rows.column("embedding").offsets.to_numpy())
        return (rows.column("vec_id").to_numpy(), rows.column("copies").to_numpy(), length,
                unit_rows(rows.column("embedding"), self.width), rows.column("home").to_numpy(),
                np.unpackbits(np.array([np.frombuffer(v, np.uint8) for v in rows.column("visits").to_pylist()]), axis=1))

    def add(self, rows: pa.RecordBatch) -> None:
        self.parts = [*(self.parts or []), self.vectors(rows)]

    def close(self) -> Iterator[pa.RecordBatch]:
        """Links among the block's own vectors."""
        if self.root is None and self.parts:
            self.own = tuple(np.concatenate(x) for x in zip(*self.parts))
            ids, copies, length, units, _, _ = self.own
            linked = (units @ units.T >= COSINE) & (length[:, None] == length)
            np.fill_diagonal(linked, False)
            self.root = linked_groups(len(ids), lambda i, others: linked[i, others])
            yield _found(ids, ids[self.root], linked @ copies)

    def visited(self, rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Links with visitors.  One that the visitor's own cell finds as well is
        counted in the cell of the smaller number."""
        yield from self.close()
        if self.root is None:
            return
        ids, copies, length, units, _, visits = self.own
        for part in (rows.slice(i, BLOCK) for i in range(0, rows.num_rows, BLOCK)):
            other_ids, other_copies, other_length, other_units, home, _ = self.vectors(part)
            linked = (units @ other_units.T >= COSINE) & (length[:, None] == other_length)
            mine, theirs = np.nonzero(linked)
            twice = (home[theirs] < self.key[0]) & (visits[mine, home[theirs]] == 1)
            mine, theirs = mine[~twice], theirs[~twice]
            yield _found(ids, ids, np.bincount(mine, other_copies[theirs], len(ids)))
            yield _found(other_ids, other_ids, np.bincount(theirs, copies[mine], len(other_ids)))
            pairs = np.unique(np.stack([theirs, self.root[mine]]), axis=1)
            yield _found(other_ids[pairs[0]], ids[pairs[1]], np.zeros(pairs.shape[1]))


def _found(a: np.ndarray, b: np.ndarray, n_links: np.ndarray) -> pa.RecordBatch:
    told = (a != b) | (n_links > 0)
    return pa.record_batch({"a": a[told], "b": b[told], "n_links": n_links[told].astype(np.int64)})


def _compare(width: int) -> Callable:
    """Links and their numbers, of rows sorted by cell, block and visitor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                cell, number, visitor = keys[:, lo].tolist()
                if block is None or block.key != (cell, number):
                    if block:
                        yield from block.close()
                    block = Block((cell, number), width)
                if visitor:
                    yield from block.visited(batch.slice(lo, hi - lo))
                else:
                    block.add(batch.slice(lo, hi - lo))
        if block:
            yield from block.close()
    return run


def near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each of ``vectors``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest ``vec_id`` reached by links, and ``kept`` marks the one that bears
    it.  ``vectors`` has a unique ``vec_id`` and an ``embedding``.
    """
    vectors = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    same = [F.xxhash64("embedding").alias("key_a"), F.hash("embedding").alias("key_b")]
    usable = vectors.where(finite & F.exists("embedding", lambda x: x != 0)).select("*", *same)
    classes = Stage(usable.groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "vectors")
    total, width = classes.df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    found = None
    if total:
        found = Stage(_links(classes.df, total, width), "vector-links").df
        groups = components(found.select("a", "b").where("a <> b"), "vector-groups").df.toDF("rep", "component_id")
        counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("n_links").alias("others"))
        reps = (classes.df.select("key_a", "key_b", F.col("vec_id").alias("rep"), "copies")
                .join(groups, "rep", "left").join(counts, "rep", "left")
                .select("key_a", "key_b", F.coalesce("component_id", "rep").alias("component_id"),
                        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
        found = usable.select("vec_id", "key_a", "key_b").join(reps, ["key_a", "key_b"]).select("vec_id", "n_links", "component_id")
        vectors = vectors.select("vec_id").join(found, "vec_id", "left")
    else:
        vectors = vectors.select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                          component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def _links(classes: DataFrame, total: int, width: int) -> DataFrame:
    """Rows ``a, b, n_links``: links between groups, and numbers of links."""
    classes = classes.select("vec_id", "copies", "embedding")
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    n_cells = cell_count(total)
    sample = classes.where(part < 1_000_000 * min(1.0, max(SAMPLE, SAMPLE_PER_CELL * n_cells) / total)).select("embedding").toArrow()
    if not sample.num_rows:
        sample = classes.select("embedding").limit(1).toArrow()
    rows = unit_rows(sample.column(0).combine_chunks(), width)
    cells = Cells(spherical_kmeans(rows, min(len(rows), n_cells)), np.ones(1, int))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in cells.parts(batch):
                own, n = np.unique(cells.place(unit_rows(part.column(0), width))[0], return_counts=True)
                yield pa.record_batch({"cell": own.astype(np.int64), "n": n.astype(np.int64)})

    sizes = classes.select("embedding").mapInArrow(homes, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    blocks = np.ones(len(cells.centres), int)
    for cell, n in sizes:
        blocks[cell] = -(-n // BLOCK)
    keys = ["cell", "block"]
    dealt = classes.mapInArrow(_deal(Cells(cells.centres, blocks), width), _DEALT)
    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "visitor")
            .mapInArrow(_compare(width), "a bigint, b bigint, n_links bigint"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all rows of ``embeddings``, whatever their labels."""
    return near_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
