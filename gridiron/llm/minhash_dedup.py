"""Near-duplicate documents by SuperMinHash signatures.

A document's set holds its distinct shingles of five consecutive words
(A-Z lower-cased, words separated by ASCII white space); a shorter text is one
shingle, a text without words has none.  Two documents are linked when their
sets' Jaccard similarity is at least 0.75, and linked documents form groups.

How it works:

1. One pass over the texts gives each set's size, its hash and its signature.
   Documents with equal sets are one class from then on.
2. A signature has 131 registers.  Every shingle visits the registers in an
   order of its own, a random line ``start + step * rank`` over the prime 131,
   and offers each one ``rank`` plus a random fraction; the least offer stays.
   Ranks of one shingle are all different, which lowers the variance against
   independent hashes, and ranks beyond the last empty register can't win, so
   the scan of a long text stops after one or two.
3. Classes that agree in a band of four registers are compared by whole
   signatures.  Of two sets at 0.75, one of 32 bands agrees except with
   probability 5e-6.  Estimates of at least 0.58 form candidate groups.
4. Within a candidate group links are confirmed on the full sets.  Copies
   already reached through others aren't compared again.

Frequent bands and large groups are dealt out in blocks; every pair of blocks
meets in one task, so no task holds a whole group and no pair is left out.

Null and empty texts have no shingles and stay alone.  An empty table gives an
empty result.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.components import components, linked_groups
from gridiron.llm.grouped import whole_groups
from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.textblocks import blocks, mix, scan
from gridiron.sources.tables import read_table

WORDS = 5
PERCENT = 75  # similarity of linked documents

REGISTERS = 131  # prime
BANDS, BAND_ROWS = 32, 4
LIKELY = 0.58  # estimated similarity from which full sets are compared

BAND_BLOCK = 2048  # signatures, and
SET_BLOCK = 1 << 20  # shingles, of a group that one block holds

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_RANKS = np.arange(REGISTERS, dtype=np.uint64) * _STEP


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words = scan(data, bounds)
    count = np.bincount(words.row, minlength=len(bounds) - 1)
    last = np.cumsum(count)
    long = np.zeros(max(0, len(words.hash) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        long = long * _STEP + words.hash[k:k + len(long)]
    long = mix(long)
    sets = []
    for n, end in zip(count.tolist(), last.tolist()):
        if n >= WORDS:
            sets.append(np.unique(long[end - n:end - WORDS + 1]))
        else:
            short = np.full(min(n, 1), n, np.uint64)
            for k in range(end - n, end):
                short = mix(short * _STEP + words.hash[k:k + 1])
            sets.append(short)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set: rank in the top byte, fraction below."""
    item = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found = np.full(len(sets) * REGISTERS, _EMPTY)
    step = (item % np.uint64(REGISTERS - 1)).astype(np.int64) + 1
    place = ((item >> np.uint64(20)) % np.uint64(REGISTERS)).astype(np.int64)
    for rank in range(REGISTERS):
        offer = mix(item + _RANKS[rank]) >> np.uint64(8)
        np.minimum.at(found, row * REGISTERS + place, offer | np.uint64(rank << 56))
        unfilled = (found.reshape(-1, REGISTERS) == _EMPTY).any(axis=1)[row]
        if not unfilled.any():
            break
        item, row, step, place = item[unfilled], row[unfilled], step[unfilled], place[unfilled]
        place = (place + step) % REGISTERS
    return found.reshape(-1, REGISTERS)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(registers), axis=0)
    for k in range(BAND_ROWS):
        keys = mix(keys * _STEP + registers[:, k:BANDS * BAND_ROWS:BAND_ROWS])
    return keys


PROFILE = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary, bands array<bigint>"


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo, data, bounds in blocks(batch.column(1)):
            sets = shingle_sets(data, bounds)
            n = np.array([len(s) for s in sets])
            registers = signatures(sets)
            keys = _band_keys(registers).astype(np.int64)
            sums = [np.array([mix(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64) for k in (1, 2)]
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(lo, len(sets)),
                "n_shingles": pa.array(n.astype(np.int64)),
                "set_a": pa.array(sums[0].view(np.int64)),
                "set_b": pa.array(sums[1].view(np.int64)),
                "sketch": pa.array([r.tobytes() for r in registers.astype(np.uint8)], pa.binary()),
                "bands": pa.array([k if m else [] for k, m in zip(keys, n)], pa.list_(pa.int64())),
            })


def in_blocks(rows: DataFrame, group: str, sizes: DataFrame) -> DataFrame:
    """Deal each group's rows to pairs of blocks so that any two rows meet.

    ``sizes`` has each group's number of ``blocks``.  Adds ``first`` and
    ``second``, the pair's blocks; a group of one block isn't repeated.
    """
    rows = rows.join(sizes, group).withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    return (rows.withColumn("other", other)
            .withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))
            .where("blocks = 1 or own <> other")
            .drop("blocks", "own", "other"))


def _linker(keys: int, prepare: Callable[[pa.Table], Callable]) -> Callable:
    """A function for mapInArrow: links ``(a, b)`` from each member of a group
    to the first one that it is connected with."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            ids = table.column("doc_id").to_numpy()
            changed = np.zeros(len(ids), bool)
            changed[0] = True
            for k in range(keys):
                column = table.column(k).to_numpy()
                changed[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(changed).tolist()
            near_in = prepare(table)
            a, b = [], []
            for lo, hi in zip(starts, [*starts[1:], len(ids)]):
                if hi - lo > 1:
                    root = linked_groups(hi - lo, near_in(lo, hi))
                    moved = np.flatnonzero(root != np.arange(hi - lo))
                    a.append(ids[lo + moved])
                    b.append(ids[lo + root[moved]])
            if a:
                yield pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})
    return run


def _by_sketch(table: pa.Table) -> Callable:
    _, data = table.column("sketch").combine_chunks().buffers()[1:]
    sketches = np.frombuffer(data, np.uint8)[:table.num_rows * REGISTERS].reshape(-1, REGISTERS)

    def near_in(lo: int, hi: int) -> Callable:
        own = sketches[lo:hi]
        return lambda i, others: (own[others] == own[i]).sum(axis=1) >= LIKELY * REGISTERS
    return near_in


def _by_set(table: pa.Table) -> Callable:
    sets: list[np.ndarray] = []
    for _, data, bounds in blocks(table.column("text").combine_chunks()):
        sets.extend(shingle_sets(data, bounds))

    def near_in(lo: int, hi: int) -> Callable:
        own = sets[lo:hi]
        size = np.array([len(s) for s in own])
        items, place = np.unique(np.concatenate(own), return_inverse=True)
        ends = np.cumsum(size)
        marked = np.zeros(len(items), bool)

        def near(i: int, others: np.ndarray) -> np.ndarray:
            mine = place[ends[i] - size[i]:ends[i]]
            marked[mine] = True
            fits = np.flatnonzero((100 * np.minimum(size[others], size[i]) >= PERCENT * np.maximum(size[others], size[i])))
            shared = np.zeros(len(others), np.int64)
            for k in fits.tolist():
                j = others[k]
                shared[k] = np.count_nonzero(marked[place[ends[j] - size[j]:ends[j]]])
            marked[mine] = False
            return 100 * shared >= PERCENT * (size[others] + size[i] - shared)
        return near
    return near_in


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the document's group, and
    ``kept`` marks the one that bears it.  ``docs`` has a unique ``doc_id``
    and a ``text``.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    profiles = Stage(docs.mapInArrow(_profiles, PROFILE), "shingle-profiles").df
    same = ["n_shingles", "set_a", "set_b"]
    classes = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep"))
    reps = Stage(profiles.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
                 .select("doc_id", "n_shingles", "sketch", "bands"), "shingle-classes")

    entries = reps.df.select("doc_id", F.explode("bands").alias("band"))
    shared = (entries.groupBy("band").count().where("count > 1")
              .select("band", F.ceil(F.col("count") / BAND_BLOCK).alias("blocks")))
    dealt = in_blocks(entries, "band", shared).join(reps.df.select("doc_id", "sketch"), "doc_id")
    keys = ["band", "first", "second"]
    likely = components(dealt.select(*keys, "doc_id", "sketch").repartition(*keys).sortWithinPartitions(*keys)
                        .mapInArrow(_linker(3, _by_sketch), "a bigint, b bigint"), "likely-copies")

    members = Stage(likely.df.select(F.col("a").alias("doc_id"), F.col("b").alias("likely"))
                    .union(likely.df.select("b", "b").distinct())
                    .join(reps.df.select("doc_id", "n_shingles"), "doc_id"), "likely-members")
    sizes = members.df.groupBy("likely").agg(F.ceil(F.sum("n_shingles") / SET_BLOCK).alias("blocks"))
    dealt = in_blocks(members.df.drop("n_shingles"), "likely", sizes)
    placed = Stage(dealt, "likely-blocks")
    keys = ["likely", "first", "second"]
    linked = components(docs.join(broadcast_checked(placed), "doc_id").select(*keys, "doc_id", "text")
                        .repartition(*keys).sortWithinPartitions(*keys)
                        .mapInArrow(_linker(3, _by_set), "a bigint, b bigint"), "copies").df

    found = (classes.join(linked.select(F.col("a").alias("rep"), "b"), "rep", "left")
             .select(*same, F.coalesce("b", "rep").alias("component_id")))
    return (profiles.select("doc_id", *same).join(found, same, "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate rows of ``documents``."""
    return near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]))
