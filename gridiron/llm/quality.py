"""Document quality by the votes of the nearest labelled documents.

A text's terms are pairs of neighbouring character classes, words by hash, and
words that repeat the one before.  Their weighted frequencies are projected on
the main directions of the labelled documents (latent semantic analysis), so a
document is a short vector.  Up to ``SAMPLE`` labelled vectors of each label are
sent to every executor; each document is compared with all of them by blocked
matrix products, and its ``NEIGHBOURS`` nearest vote with their cosines as
weights.

Null and empty texts have no vector: they get the share of good documents among
those labelled, and 0.5 if there are none.  An empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.labelled import held_out, training_sample
from gridiron.llm.textblocks import blocks, scan
from gridiron.sources.tables import read_table

SAMPLE = 2_000
NEIGHBOURS = 15
DIMENSIONS = 32
GOOD_SCORE = 0.5
BLOCK = 1_024  # documents compared at a time

#: Character classes; each further punctuation mark of ASCII is one of its own.
_CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
            bytes(range(128, 256)), b".,", b"'\"()")
_CLASS = np.full(256, len(_CLASSES), np.int64)
for _number, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _number
_MARKS = [b for b in range(33, 127) if _CLASS[b] == len(_CLASSES)]
_CLASS[_MARKS] = len(_CLASSES) + 1 + np.arange(len(_MARKS)) % 7
_N_CLASSES = int(_CLASS.max()) + 1
_PAIRS, _WORDS = _N_CLASSES ** 2, 128
TERMS = _PAIRS + _WORDS + 2  # and repeated words, and words that aren't


def term_frequencies(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Square roots of the terms' shares in each text, one row a text."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    kind = _CLASS[data]
    same = row[1:] == row[:-1]
    pairs = np.bincount((row[1:] * _PAIRS + kind[:-1] * _N_CLASSES + kind[1:])[same], minlength=n * _PAIRS).reshape(n, -1)
    words = scan(data, bounds)
    named = np.bincount(words.row * _WORDS + (words.hash % np.uint64(_WORDS)).astype(np.int64), minlength=n * _WORDS).reshape(n, -1)
    again = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    repeats = np.bincount(words.row[1:] * 2 + again, minlength=n * 2).reshape(n, -1)
    return np.hstack([np.sqrt(x / np.maximum(1, x.sum(axis=1, keepdims=True))) for x in (pairs, named, repeats)]).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled latent vectors of length one, and how to project others."""

    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms - self.centre) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.good):
            return np.full(len(terms), 0.5)
        scores = np.full(len(terms), float(self.good.mean()))
        filled = np.flatnonzero(terms.any(axis=1))
        for part in np.split(filled, range(BLOCK, len(filled), BLOCK)):
            near = self.project(terms[part]) @ self.vectors.T
            top = np.argpartition(-near, min(NEIGHBOURS, near.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            weight = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6).astype(float)
            scores[part] = (weight * self.good[top]).sum(axis=1) / weight.sum(axis=1)
        return scores.clip(0, 1)


def learn(sample: DataFrame) -> Neighbours:
    """Latent vectors from ``text, label`` rows, label 1 being good.  The sample
    is bounded, and so is what comes to the driver."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, bounds in blocks(batch.column(0)):
                rows = term_frequencies(data, bounds)
                yield pa.record_batch({"terms": pa.array([r.tobytes() for r in rows], pa.binary()),
                                       "label": batch.column(1).slice(lo, len(rows)).cast(pa.int32())})

    rows = sample.where(F.length("text") > 0).select("text", "label").mapInArrow(terms, "terms binary, label int").collect()
    found = np.array([np.frombuffer(r["terms"], np.float32) for r in rows], np.float32).reshape(-1, TERMS)
    centre = found.mean(axis=0) if rows else np.zeros(TERMS, np.float32)
    _, directions = np.linalg.eigh((found - centre).T @ (found - centre))
    model = Neighbours(centre, directions[:, -DIMENSIONS:].astype(np.float32), np.zeros((0, DIMENSIONS), np.float32),
                       np.array([r["label"] for r in rows], float))
    model.vectors = model.project(found)
    return model


def score_quality(docs: DataFrame, model: Neighbours) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and ``predicted``, 0 or 1, of ``docs``.
    Nothing but the texts is scored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(term_frequencies(data, bounds)) for _, data, bounds in blocks(batch.column(1))]
            yield pa.record_batch({"doc_id": batch.column(0), "score": pa.array(np.concatenate([[], *scores]), pa.float64())})

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scored = docs.mapInArrow(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each row of ``documents``; a third is held out."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    held = held_out(3, 1)
    labels = read_table(spark, root, "labels", ["doc_id", "quality"])
    model = learn(training_sample(docs, labels, "quality", held, SAMPLE))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held.alias("held_out"), "score", "predicted")
