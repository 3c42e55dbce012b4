r"""Which tokens of two tokenizers cover the same text.

Each text is encoded by a byte-level BPE (A, a ``tokenizers`` file) and by a
SentencePiece model (B).  Both cut the same bytes, a space and the text, so the
cumulative ends of their tokens can be compared.  A hash table from A's ends to
their places is asked for each of B's ends; the ends found in both cut the two
lists of ids into groups.  In each group every pair of tokens whose bytes overlap
is linked.

How often a pair of ids is linked, over all documents, tells good translations
from chance ones.  Pairs of common counts, at most :data:`SENT_PAIRS`, are sent to
every task; documents with rarer pairs get those counts by a join.

Texts that are null or empty, or that a tokenizer doesn't give back byte for byte,
have no tokens: zeros and no groups.  The names of special tokens are plain text.
An empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage
from gridiron.llm.textblocks import buffers
from gridiron.sources.tables import read_table

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
SENT_PAIRS = 2_000_000
BLOCK = 1 << 20  # bytes of text aligned at a time
LONG_RUN = 100_000  # white space of which tiktoken's pattern overflows its stack

#: How a byte-level BPE cuts a text before it merges bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level files:
    itself, or one from 256 on for those that don't print."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """Ids of a byte-level BPE, merged by tiktoken, which is the fastest."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        signs = byte_signs()
        written = lambda token: bytes(map(signs.__getitem__, token))
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
        order = [*signs, *merged]
        self.path = path
        self.ids = np.array([model["vocab"][t] for t in order])
        self.encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, special_tokens={},
                                          mergeable_ranks={written(t): i for i, t in enumerate(order)})
        self.tokens = [b""] * (int(self.ids.max()) + 1)
        for i, token in zip(self.ids.tolist(), order):
            self.tokens[i] = written(token)

    @property
    @lru_cache(maxsize=1)
    def patient(self):
        """The same tokenizer without tiktoken, for texts with very long runs."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_RUN and max(map(len, _runs(text)), default=0) >= LONG_RUN:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.int64)
        return self.ids[self.encoding.encode_to_numpy(text, disallowed_special=())]


def _runs(text: str) -> list[str]:
    import re

    return re.findall(r"\s{1000,}", text)


class PieceTokens:
    """Ids of a SentencePiece model, which puts a space before the text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.tokens = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.get_piece_size())))]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Both tokenizers, and each token as bytes, as a length and as text."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.a, self.b = ByteTokens(byte_bpe), PieceTokens(piece_bpe)
        self.bytes = [pa.array(t.tokens, pa.binary()) for t in (self.a, self.b)]
        self.sizes = [np.array([len(x) for x in t.tokens]) for t in (self.a, self.b)]
        self.n_b = len(self.b.tokens)
        n_a = len(self.a.tokens)
        #: Ids as text with what follows them: "," inside a list, then "|" or ";".
        self.written = pa.array([f"{i}{after}" for n, last in ((n_a, "|"), (self.n_b, ";"))
                                 for after in (",", last) for i in range(n)], pa.large_string())
        self.at = np.array([0, n_a, 2 * n_a, 2 * n_a + self.n_b])

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both; none for texts that either doesn't give back."""
        a = [self.a.encode(" " + t) for t in texts]
        b = [np.array(ids, np.int64) for ids in self.b.encode(texts)]
        for i, text in enumerate(texts):
            want = b" " + text.encode()
            if not text or any(self.sizes[k][ids].sum() != len(want) or self._joined(k, ids) != want
                               for k, ids in enumerate((a[i], b[i]))):
                a[i] = b[i] = np.zeros(0, np.int64)
        return a, b

    def _joined(self, k: int, ids: np.ndarray) -> bytes:
        return self.bytes[k].take(pa.array(ids)).buffers()[2].to_pybytes()

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """Numbers, groups and links of each text; links as ``a * n_b + b``."""
        a, b = self.encode(texts)
        n_a, n_b = (np.array([len(x) for x in side]) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        ends_a, ends_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])

        place = pc.index_in(pa.array(ends_b), value_set=pa.array(ends_a))
        shared = place.is_valid().to_numpy(zero_copy_only=False)
        last_b = np.flatnonzero(shared)
        last_a = place.drop_null().to_numpy().astype(np.int64)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group_a = np.repeat(np.arange(len(last_a)), size_a)
        group_b = np.repeat(np.arange(len(last_b)), size_b)

        # Written in order: a group's A ids, then its B ids.
        text = np.empty(len(a) + len(b), np.int64)
        ends_group = np.zeros(len(a), bool)
        ends_group[last_a] = True
        text[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = a + self.at[0] + ends_group * self.at[1]
        text[np.arange(len(b)) + (last_a + 1)[group_b]] = b + self.at[2] + shared * self.n_b
        _, bounds, data = self.written.take(pa.array(text)).buffers()
        stops = np.frombuffer(bounds, np.int64)[np.concatenate(([0], np.cumsum(n_a + n_b)))].tolist()
        data = memoryview(data) if data else b""
        digests = [sha256(data[lo:hi - 1]).hexdigest() if hi > lo else "" for lo, hi in zip(stops, stops[1:])]

        # A group's links: each end of either side closes one overlap.
        inner = ~shared
        at = np.concatenate((ends_a, ends_b[inner]))
        order = np.argsort(at, kind="stable")
        own_a = np.concatenate((np.arange(len(a)), np.searchsorted(ends_a, ends_b[inner])))[order]
        own_b = np.concatenate((np.searchsorted(ends_b, ends_a), np.flatnonzero(inner)))[order]
        links = a[own_a] * self.n_b + b[own_b]
        text_of = np.repeat(np.arange(len(texts)), n_a)
        return {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of[last_a], minlength=len(texts)),
                "groups_sha256": digests, "links": links,
                "n_links": np.bincount(text_of[own_a], minlength=len(texts))}


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    return Aligner(byte_bpe, piece_bpe)


def _listed(rows: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
    bounds = np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


_ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
            "pairs array<bigint>, times array<bigint>")


def _align_texts(byte_bpe: str, piece_bpe: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(byte_bpe, piece_bpe)
        for batch in batches:
            _, bounds = buffers(batch.column("text"))
            lo = 0
            while lo < batch.num_rows:
                hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + BLOCK, "right")) - 1)
                part, n = batch.slice(lo, hi - lo), hi - lo
                lo = hi
                found = tools.align([t or "" for t in part.column("text").to_pylist()])
                row = np.repeat(np.arange(n), found["n_links"])
                order = np.lexsort((found["links"], row))
                row, links = row[order], found["links"][order]
                first = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (links[1:] != links[:-1])))[:len(row)])
                times = np.diff(first, append=len(row))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), **{k: pa.array(found[k], pa.int64()) for k in ("n_a", "n_b", "n_groups", "n_links")},
                    "groups_sha256": pa.array(found["groups_sha256"], pa.string()),
                    "pairs": _listed(row[first], links[first], n), "times": _listed(row[first], times, n)})
    return run


def _count_known(keys: np.ndarray, counts: np.ndarray, best: np.ndarray) -> Callable:
    """Sums over the links of known pairs, and the other pairs with their times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            row = np.repeat(np.arange(n), np.diff(batch.column("pairs").offsets.to_numpy()))
            pairs, times = (batch.column(c).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            sums = np.zeros((2, n), np.int64)
            np.add.at(sums[0], row[known], times[known] * best[at[known]])
            np.add.at(sums[1], row[known], times[known] * counts[at[known]])
            rest = ~known
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
            yield pa.record_batch([*kept, pa.array(sums[0]), pa.array(sums[1]), batch.column("groups_sha256"),
                                   _listed(row[rest], pairs[rest], n), _listed(row[rest], times[rest], n)],
                                  [*_RESULT, "pairs", "times"])
    return run


_RESULT = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def count_pairs(aligned: DataFrame, n_b: int) -> DataFrame:
    """``pair, n, best``: documents that hold each pair, and whether none of its
    A id is held by more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = Stage(counts.withColumn("a", F.expr(f"pair div {n_b}")), "pair-counts").df
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))


def token_links(docs: DataFrame, byte_bpe: str, piece_bpe: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_best`` counts the links whose pair no other pair of its A id outnumbers,
    ``count_sum`` sums the pairs' documents over the links.  ``docs`` has a unique
    ``doc_id`` and a ``text``; the files must be readable on every executor.
    """
    aligned = Stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
                    .mapInArrow(_align_texts(byte_bpe, piece_bpe), _ALIGNED), "aligned").df
    pairs = Stage(count_pairs(aligned, aligner(byte_bpe, piece_bpe).n_b), "pairs").df
    size = F.floor(F.log2("n")).cast("int")
    least, room = 0, SENT_PAIRS
    for power, n in sorted(pairs.groupBy(size.alias("power")).count().collect(), reverse=True):
        room -= n
        if room < 0:
            least = 2 ** (power + 1)
            break
    common = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()
    keys, counts, best = (common.column(c).to_numpy() for c in ("pair", "n", "best"))
    summed = aligned.mapInArrow(_count_known(keys, counts, best), _ALIGNED.replace(
        "groups_sha256", "n_best bigint, count_sum bigint, groups_sha256"))
    if not least:
        return summed.select(*_RESULT)
    summed = Stage(summed, "common-pairs").df
    rare = (summed.select("doc_id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("doc_id", "link.*")
            .join(pairs.where(F.col("n") < least), F.col("pairs") == F.col("pair")).groupBy("doc_id")
            .agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more")))
    total = {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0))}
    return summed.join(rare, "doc_id", "left").withColumns(total).select(*_RESULT)


def document_token_links(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token links of every row of ``documents``, with the tokenizers in ``folder``,
    by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return token_links(read_table(spark, root, "documents", ["doc_id", "text"]),
                       os.path.join(folder, BYTE_BPE), os.path.join(folder, PIECE_BPE))
