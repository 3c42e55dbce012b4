"""From raw documents to training sequences.

Each stage takes the session, what the stage before it kept, and the folder of
the tables; :func:`run` writes and rereads the rows between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import decontaminate, labelled, line_dedup, minhash_dedup, packing, toxicity
from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` but those whose ``doc_id`` is in ``ids``."""
    return docs.join(broadcast_checked(Stage(ids.select("doc_id"), name)), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from all labels, accepts."""
    sample = labelled.training_sample(read_table(spark, root, "documents"), read_table(spark, root, "labels"),
                                      "toxic", F.lit(False), toxicity.SAMPLE)
    scored = toxicity.score_toxicity(docs, toxicity.learn(sample))
    return _without(docs, scored.where("predicted = 1"), "toxic-dropped")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that many of them repeat."""
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, minhash_dedup.near_duplicates(docs).where("not kept"), "copies-dropped")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, root, "benchmark"))
    return _without(docs, found.where("contaminated"), "contaminated-dropped")


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences; no copies are left that have to be kept apart."""
    return packing.pack_documents(docs.withColumn("cluster", F.col("doc_id")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = Stage(stage(spark, docs, root), f"pipeline-{name}").df
    return docs
