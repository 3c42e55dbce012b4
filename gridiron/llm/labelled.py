"""Labelled documents to learn from, and those held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int) -> Column:
    """True for the documents of one fold, told by the CRC-32 of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held: Column, size: int) -> DataFrame:
    """``doc_id, text, label`` of about ``size`` labelled documents of each of
    the labels 0 and 1, or all if there are fewer, without those held out.

    The documents with the smallest hashes are taken, so a run can be repeated.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where(F.col("label").isin(0, 1) & ~held)
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    share = {k: 1_000_000 * min(1.0, size / n) for k, n in counts.items()}
    chosen = known.where(part < F.when(F.col("label") == 1, share.get(1, 0.0)).otherwise(share.get(0, 0.0)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
