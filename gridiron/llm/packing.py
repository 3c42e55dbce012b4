"""Documents packed into training sequences of a fixed number of words.

Best fit: longest first, each piece goes to the sequence with the least room that
still holds it.  Sequences are kept in order of their room and carry bitmaps: of
the duplicate clusters in them, and of the sources they hold one, two and three
documents of.  A piece that would put two copies, or a fourth document of one
source, into a sequence goes on to the next larger room, until the tightest
compatible sequence is found; if there is none it opens a new one.

A longer document is cut between words into pieces of a full sequence and a rest.
Nothing is dropped: the pieces of a document, joined, are its text.

Documents are dealt out by their hash in shards of about ``SHARD`` documents, or
``SHARD_BYTES`` of text if they are long, and each shard is packed by one task.  So a
common source or cluster is spread over all tasks, and so are the pieces of a long
document.

Null and empty texts are pieces of no words.  A null source or cluster conflicts
with nothing.  An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.grouped import whole_groups
from gridiron.llm.minhash_dedup import near_duplicates
from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.textblocks import blocks, scan
from gridiron.sources.tables import read_table

WORDS = 2048
PER_SOURCE = 3
SHARD = 2048
SHARD_BYTES = 1 << 24

_PIECES = "shard bigint, doc_id bigint, piece int, n_words int, source string, cluster bigint, text string"
_PACKS = "pack_id bigint, n_words int, doc_ids array<bigint>, pieces array<int>, texts array<string>"


@dataclass
class Pack:
    room: int
    clusters: int = 0
    sources: list[int] = field(default_factory=lambda: [0] * PER_SOURCE)
    members: list[int] = field(default_factory=list)

    def takes(self, cluster: int, source: int) -> bool:
        return not (self.clusters & cluster or self.sources[-1] & source)

    def add(self, member: int, n_words: int, cluster: int, source: int) -> None:
        self.members.append(member)
        self.room -= n_words
        self.clusters |= cluster
        for k, held in enumerate(self.sources):
            self.sources[k] |= source
            source &= held


def best_fit(n_words: list[int], clusters: list, sources: list) -> list[Pack]:
    """Packs of pieces by number; the pieces come longest first."""
    bits: dict = defaultdict(lambda: 1 << len(bits))
    packs: list[Pack] = []
    rooms: list[tuple[int, int]] = []  # room and number of each pack, in order
    for member, n in enumerate(n_words):
        cluster = 0 if clusters[member] is None else bits["cluster", clusters[member]]
        source = 0 if sources[member] is None else bits["source", sources[member]]
        at = bisect_left(rooms, (n, -1))
        while at < len(rooms) and not packs[rooms[at][1]].takes(cluster, source):
            at += 1
        number = rooms.pop(at)[1] if at < len(rooms) else len(packs)
        if number == len(packs):
            packs.append(Pack(WORDS))
        packs[number].add(member, n, cluster, source)
        insort(rooms, (packs[number].room, number))
    return packs


def _cut(shards: int) -> Callable:
    """Documents as pieces of at most ``WORDS`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, bounds in blocks(batch.column("text")):
                words = scan(data, bounds)
                count = np.bincount(words.row, minlength=len(bounds) - 1)
                first = np.cumsum(count) - count
                row, piece, size, text = [], [], [], []
                for i, n in enumerate(count.tolist()):
                    starts = words.start[first[i] + WORDS:first[i] + n:WORDS].tolist()
                    for k, (a, b) in enumerate(zip([bounds[i], *starts], [*starts, bounds[i + 1]])):
                        row.append(i)
                        piece.append(k)
                        size.append(min(WORDS, n - k * WORDS))
                        text.append(data[a:b].tobytes().decode())
                part = batch.slice(lo, len(bounds) - 1).take(pa.array(row, pa.int64()))
                shard = (part.column("part").to_numpy() + np.array(piece, np.int64)) % shards
                yield pa.record_batch({
                    "shard": shard, "doc_id": part.column("doc_id"), "piece": pa.array(piece, pa.int32()),
                    "n_words": pa.array(size, pa.int32()), "source": part.column("source"), "cluster": part.column("cluster"),
                    "text": pa.array(text, pa.string())})
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, 1):
        shards = table.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        for lo, hi in zip(cuts, cuts[1:]):
            part = table.slice(lo, hi - lo)
            n_words, clusters, sources, ids, pieces, texts = (
                part.column(c).to_pylist() for c in ("n_words", "cluster", "source", "doc_id", "piece", "text"))
            packs = best_fit(n_words, clusters, sources)
            yield pa.record_batch({
                "pack_id": pa.array([(int(shards[lo]) << 32) + k for k in range(len(packs))], pa.int64()),
                "n_words": pa.array([WORDS - p.room for p in packs], pa.int32()),
                "doc_ids": pa.array([[ids[m] for m in p.members] for p in packs], pa.list_(pa.int64())),
                "pieces": pa.array([[pieces[m] for m in p.members] for p in packs], pa.list_(pa.int32())),
                "texts": pa.array([[texts[m] for m in p.members] for p in packs], pa.list_(pa.string()))})


def shard_count(docs: DataFrame) -> int:
    """Shards that documents need, by their number and by their bytes."""
    n_docs, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(1, -(-n_docs // SHARD), -(-(size or 0) // SHARD_BYTES))


def pack_documents(docs: DataFrame, shards: int | None = None) -> DataFrame:
    """``pack_id, n_words, doc_ids, pieces, texts``, one row a sequence.

    ``docs`` has a unique ``doc_id``, a ``text``, a ``source`` and a ``cluster``
    of copies, which may be null.  They are counted unless ``shards`` is given.
    """
    shards = shards or shard_count(docs)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
                       F.col("cluster").cast("bigint").alias("cluster"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("part"))
    return (docs.mapInArrow(_cut(shards), _PIECES).repartition("shard")
            .sortWithinPartitions("shard", F.desc("n_words"), "doc_id", "piece").mapInArrow(_pack, _PACKS))


def document_packs(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of all rows of ``documents``, near-duplicates kept apart."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "source"])
    copies = Stage(near_duplicates(docs).select("doc_id", F.col("component_id").alias("cluster")), "clusters")
    clustered = docs.select("doc_id", "text", "source").join(broadcast_checked(copies), "doc_id")
    return pack_documents(clustered, shard_count(docs))  # counted before the join, which may shuffle the texts
