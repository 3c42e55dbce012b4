r"""Phrases whose words belong together, by dynamic itemset counting.

Texts are cut into pieces at punctuation and line ends, pieces into words at
spaces and tabs, with A-Z lower-cased.  Every language is counted on its own.

The documents are dealt to :data:`SHARDS` shards, which are scanned in turn,
over and over.  Words are counted from the first scan on.  A longer phrase is
counted from the scan after which both its subphrases, the phrase without its
last and without its first word, have reached the threshold, and its count is
complete after one full cycle.  So words, pairs and longer phrases are counted
in the same scans, and rare phrases are seldom counted at all.

A scan looks up subphrases in a table of hashes with one byte per slot, the
number of the scan from which longer phrases count.  Two phrases may share a slot;
that starts a count too early and changes no result.  Phrases are told apart by
64-bit hashes while they are counted, which gathers one row per phrase and task.

A null or empty text has no words, a null language is ``und``, repeated
documents each count, an empty table gives an empty result and further columns
are ignored.  Only a piece of text without any separator is held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage
from gridiron.llm.textblocks import buffers, mix, scan
from gridiron.sources.tables import read_table

MIN_COUNT = 30
MOST_WORDS = 4
INSIDE = 80  # per cent of a phrase's occurrences that a longer one may hold
TOP = 2_000

SHARDS = 3
PARTS = 12  # of the texts, dealt to the shards
#: Parts in which phrases are named, one range after the other.  Most phrases are in
#: the first; later tasks name only those that are still without a text.
NAMING = ((0, 1), (1, 3), (3, 12))
SPAN = 1 << 20  # bytes scanned at a time
SLOTS = (1 << 20, 1 << 26)  # least and most slots; in between one per 64 bytes of text
BITS = (1 << 20, 1 << 29)  # the same for bits, one per 8 bytes, that tell frequent phrases
NAMED = 1 << 20  # phrases that a task remembers to have named

_PIECES = np.zeros(256, bool)
_PIECES[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAKS = _PIECES.copy()
_BREAKS[[0x20, 0x09]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)
NEVER = 255


def spans(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Texts in spans of about ``SPAN`` bytes that end with a text or a piece:
    first row, bytes, bounds."""
    lo = 0
    while lo < len(data):
        hi = min(lo + SPAN, len(data))
        if hi < len(data):
            text = bounds[np.searchsorted(bounds, hi, "right") - 1]
            piece = np.flatnonzero(_PIECES[data[max(lo, text):hi]])
            hi = max(lo, text) + piece[-1] + 1 if len(piece) else text
            while hi <= lo:  # one piece longer than a span
                end = min(int(bounds[np.searchsorted(bounds, lo, "right")]), len(data))
                piece = np.flatnonzero(_PIECES[data[lo:end]])
                hi = lo + piece[0] + 1 if len(piece) else end
        row = np.searchsorted(bounds, lo, "right") - 1
        inside = bounds[row + 1:np.searchsorted(bounds, hi, "left")]
        yield row, data[lo:hi], np.concatenate(([lo], inside, [hi])) - lo
        lo = hi


def phrases(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each span of a batch of ``lang, text``: its words, the row of each, the
    hashes of the phrases of 1 to ``MOST_WORDS`` words that begin there, and
    whether the next word is in the same piece."""
    data, bounds = buffers(batch.column("text"))
    langs = batch.column("lang").dictionary_encode()
    names, name_bounds = buffers(langs.dictionary)
    codes = np.frombuffer(b"".join(
        int(mix(np.array([hash_bytes(names[a:b])], np.uint64))[0]).to_bytes(8, "little")
        for a, b in zip(name_bounds, name_bounds[1:])), np.uint64)
    seeds = codes[langs.indices.to_numpy()]
    for first, part, inner in spans(data, bounds):
        words = scan(part, inner, _BREAKS)
        row = words.row + first
        piece = np.cumsum(_PIECES[part])[words.start]
        joined = (row[1:] == row[:-1]) & (piece[1:] == piece[:-1])
        sums = [seeds[row] + words.hash]
        for k in range(1, MOST_WORDS):
            sums.append(sums[-1][:-1] * _STEP + words.hash[k:])
        yield words, row, [mix(s) for s in sums], joined


def hash_bytes(data: np.ndarray) -> np.uint64:
    """A 64-bit hash of a short run of bytes."""
    total = np.uint64(len(data))
    with np.errstate(over="ignore"):
        for byte in data:
            total = total * _STEP + np.uint64(byte) + np.uint64(1)
    return total


def starts(hashes: list[np.ndarray], joined: np.ndarray, slots: np.ndarray) -> Iterator[np.ndarray]:
    """For phrases of each length, the scan from which each is counted."""
    shift = np.uint64(64 - (len(slots).bit_length() - 1))
    start = np.zeros(len(hashes[0]), np.uint8)
    yield start
    for k in range(1, len(hashes)):
        opens = np.full(len(start), NEVER, np.uint8)
        known = np.flatnonzero(start < NEVER)
        opens[known] = slots[hashes[k - 1][known] >> shift]
        opens = np.maximum(opens, start)
        start = np.maximum(opens[:-1], opens[1:])
        start[~joined[k - 1:]] = NEVER
        yield start


def _scan_shard(step: int, slots: np.ndarray) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, hashes, joined in phrases(batch):
                for k, start in enumerate(starts(hashes, joined, slots)):
                    due = np.flatnonzero((start <= step) & (start.astype(int) + SHARDS > step))
                    ids, first, n = np.unique(hashes[k][due], return_index=True, return_counts=True)
                    yield pa.record_batch({
                        "phrase_id": ids.view(np.int64), "start": start[due[first]].astype(np.int32),
                        "n_words": np.full(len(ids), k + 1, np.int32), "n": n})
    return run


_COUNTED = "phrase_id bigint, start int, n_words int, n bigint"


def table_size(limits: tuple[int, int], wanted: int) -> int:
    """The power of two at or below ``wanted``, within limits."""
    return 1 << min(max(wanted, limits[0]), limits[1]).bit_length() - 1


def marked(places: DataFrame, size: int) -> np.ndarray:
    """A packed table of ``size`` bits, set at the values of the only column."""
    place = F.col(places.columns[0]) + 1
    table = np.zeros(max(size // 8, 4096), np.uint8)
    blocks = places.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toArrow()
    for block, bits in zip(blocks.column(0).to_pylist(), blocks.column(1).to_pylist()):
        table[(block - 1) * 4096:block * 4096] = np.frombuffer(bits, np.uint8)[:len(table)]
    return table


def count_phrases(docs: DataFrame, n_bytes: int) -> tuple[Stage | None, int]:
    """``phrase_id, start, n_words, n`` of every phrase in ``docs`` (``part, lang,
    text``) with ``n`` of at least ``MIN_COUNT``, and the number of scans."""
    size = table_size(SLOTS, n_bytes // 64)
    shift = 64 - (size.bit_length() - 1)
    slots = np.full(size, NEVER, np.uint8)
    counted, last, step = None, 0, 0
    frequent = F.col("n") >= MIN_COUNT
    while step < last + SHARDS:
        shard = docs.where(F.col("part") % SHARDS == step % SHARDS).select("lang", "text")
        rows = shard.mapInArrow(_scan_shard(step, slots), _COUNTED)
        if counted:
            rows = rows.union(counted.df.where(frequent | (F.col("start") + SHARDS > step)))
        merged = Stage(rows.groupBy("phrase_id", "start", "n_words").agg(F.sum("n").alias("n"))
                       .select("phrase_id", "start", "n_words", "n"), "phrase-counts")
        if counted:
            counted.drop()
        counted, step = merged, step + 1
        reached = marked(counted.df.where(frequent & (F.col("n_words") < MOST_WORDS)).select(
            F.shiftrightunsigned("phrase_id", shift)), size)
        fresh = np.unpackbits(reached, bitorder="little")[:size].astype(bool) & (slots == NEVER)
        slots[fresh] = step
        last = step if fresh.any() else last
    return counted, step


def _probes(bits: int) -> tuple[int, int]:
    """Two shifts that take different bits of a hash as places in a table."""
    return 64 - bits, (64 - bits) // 2


def _name_phrases(table: np.ndarray) -> Callable:
    """Texts of the phrases whose bits are set, seldom more than once a task, and
    each language's number of words."""
    bits = (8 * len(table)).bit_length() - 1
    columns = pa.schema({"phrase_id": pa.int64(), "lang": pa.string(), "phrase": pa.string(), "n_words": pa.int64()})

    def is_set(ids: np.ndarray) -> np.ndarray:
        found = np.ones(len(ids), bool)
        for shift in _probes(bits):
            place = (ids >> np.uint64(shift)) & np.uint64(8 * len(table) - 1)
            found &= (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        named = np.zeros(NAMED, np.uint64)
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for words, row, hashes, joined in phrases(batch):
                at, n = np.unique(row, return_counts=True)
                found = [(None, langs[i], None, count) for i, count in zip(at.tolist(), n.tolist())]
                whole = np.ones(len(row), bool)
                for k, ids in enumerate(hashes):
                    if k:
                        whole = whole[:-1] & joined[k - 1:]
                    new = np.flatnonzero(whole & (named[ids % np.uint64(NAMED)] != ids))
                    new = new[is_set(ids[new])]
                    ids, first = np.unique(ids[new], return_index=True)
                    named[ids % np.uint64(NAMED)] = ids
                    for key, i in zip(ids.view(np.int64).tolist(), new[first].tolist()):
                        text = words.data[words.start[i]:words.end[i + k]].tobytes().decode()
                        found.append((key, langs[row[i]], " ".join(w for w in text.replace("\t", " ").split(" ") if w), 0))
                if found:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), columns.types)], schema=columns)
    return run


def frequent_phrases(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, n`` of phrases of 1 to ``MOST_WORDS`` words that occur at
    least ``MIN_COUNT`` times, and ``lang, n``, the words of each language."""
    texts = docs.select(F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int").alias("part"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    texts = Stage(texts.where(F.octet_length("text") > 0), "phrase-texts", "part")
    n_bytes = texts.df.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    counted, _ = count_phrases(texts.df, n_bytes)
    frequent = counted.df.where(F.col("n") >= MIN_COUNT).select("phrase_id", "n")
    size = table_size(BITS, n_bytes // 8)
    places = F.explode(F.array(*[F.shiftrightunsigned("phrase_id", shift).bitwiseAND(size - 1)
                                 for shift in _probes(size.bit_length() - 1)]))
    named, unnamed = None, frequent
    for first, last in NAMING:
        rows = texts.df.where(F.col("part").between(first, last - 1)).select("lang", "text").mapInArrow(
            _name_phrases(marked(unnamed.select(places), size)), "phrase_id bigint, lang string, phrase string, n_words bigint")
        rows = Stage(rows.groupBy("phrase_id", "lang", "phrase").agg(F.sum("n_words").alias("n_words")), "phrase-names").df
        if last < PARTS:
            unnamed = Stage(unnamed.join(rows.select("phrase_id"), "phrase_id", "left_anti"), "unnamed-phrases").df
        named = named.union(rows) if named else rows
    words = named.where("phrase_id is null").groupBy("lang").agg(F.sum("n_words").alias("n"))
    # A phrase in the table by chance alone may be named twice.
    named = named.where("phrase_id is not null").select("phrase_id", "lang", "phrase").distinct()
    return named.join(frequent, "phrase_id").select("lang", "phrase", "n"), words


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The first ``top`` phrases of each language, by how often their two parts
    occur together: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of 2 to ``MOST_WORDS`` words that occurs ``a`` times is cut in two
    where ``a`` is the smallest share of ``l + r``, the occurrences of its parts.  It
    goes if a longer phrase around it occurs nearly as often.
    """
    found, words = frequent_phrases(docs)
    found = Stage(found.withColumn("words", F.split("phrase", " ")), "frequent-phrases").df
    longer = found.where(F.size("words") > 1)
    cuts = longer.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
            k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"),
            F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("right")))).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut.*")
    parts = found.select("lang", "phrase", "n")
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
            .join(parts.toDF("lang", "right", "r"), ["lang", "right"]))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    spans_of = F.flatten(F.transform(F.expr("sequence(2, size(words) - 1)"), lambda k: F.transform(
        F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.array_join(F.slice("words", i, k), " "))))
    around = (longer.where(F.size("words") > 2).select("lang", "n", F.explode(spans_of).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("held")))
    alone = F.expr(f"held is null or 100 * cast(held as decimal(19,0)) < {INSIDE} * cast(a as decimal(19,0))")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(around, ["lang", "phrase"], "left").where(alone)
            .withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of each language of ``documents``."""
    return collocations(read_table(spark, root, "documents", ["lang", "text"]))
