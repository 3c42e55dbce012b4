r"""Repeated lines, dropped with an index of levelled sorted runs.

A line's key is the line without ASCII white space at its ends, A-Z
lower-cased.  Keys of at least 40 characters that occur in at least 5
documents are boilerplate: their lines go from every document but the one with
the largest ``doc_id``.

The index works like a log-structured merge tree.  Its runs are tables of line
hashes, sorted, with the number of documents and the largest ``doc_id`` that
hold each.  Every batch of documents is merge-joined with the runs: keys without
a match are new and make up the batch's own run, so a key is new in one run only;
the others are kept beside them as recounts.  When a level has four runs they are
compacted into one run of the next level.  Each batch is about as large as all
before it, so twice the documents take one more batch, and joining with all runs
costs a few passes over the hashes, however many documents there are.

Most keys occur once.  Only those with recounts are added up at the end, before
the lines of frequent keys are looked up.

A null or empty text is one empty line.  A line repeated inside one document
counts once and, where the document keeps the key, stays each time.  An empty
table gives an empty result; further columns are kept.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.text_columns import ascii_lower, strip_blanks
from gridiron.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5
RUNS_PER_LEVEL = 4
FIRST_BATCH = 20_000  # documents

_KEY = ["hash", "check"]  # 96 bits of a line's key


def line_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, line, hash, check`` of the lines long enough to be dropped."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "words"))
    lines = lines.withColumn("words", strip_blanks(F.col("words"))).where(F.char_length("words") >= MIN_CHARS)
    lines = lines.withColumn("words", ascii_lower(F.col("words")))
    return lines.select("doc_id", "line", F.xxhash64("words").alias("hash"), F.hash("words").alias("check"))


class LineIndex:
    """Runs of line hashes by level; the newest level comes first.

    Rows with ``known`` recount a key that an earlier run holds as new.
    """

    def __init__(self) -> None:
        self.levels: list[list[Stage]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Add a batch's ``doc_id, hash, check``; its documents are new ones."""
        held = keys.select("doc_id", *_KEY).distinct().groupBy(*_KEY)
        held = held.agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            runs = self._rows(known=False).select(*_KEY, F.lit(True).alias("known"))
            held = held.join(runs.hint("merge"), _KEY, "left").withColumn("known", F.col("known").isNotNull())
        else:
            held = held.withColumn("known", F.lit(False))
        self._store(held, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(Stage(run.sortWithinPartitions("known", *_KEY), f"lines-level-{level}", "known"))
        if len(full := self.levels[level]) == RUNS_PER_LEVEL:
            rows = reduce(DataFrame.union, [run.df for run in full]).groupBy(*_KEY, "known")
            self.levels[level] = []
            self._store(rows.agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")), level + 1)
            for old in full:
                old.drop()

    def _rows(self, known: bool) -> DataFrame:
        runs = [run.df for level in self.levels for run in level]
        return reduce(DataFrame.union, runs).where(F.col("known") == known).select(*_KEY, "n_docs", "last_doc")

    def frequent(self) -> DataFrame:
        """Keys in at least ``MIN_DOCS`` documents, over all runs."""
        again = self._rows(known=True).groupBy(*_KEY).agg(F.sum("n_docs").alias("more"), F.max("last_doc").alias("other"))
        n_docs = F.col("n_docs") + F.coalesce("more", F.lit(0))
        return (self._rows(known=False).join(again, _KEY, "left")
                .select(*_KEY, n_docs.alias("n_docs"), F.greatest("last_doc", "other").alias("last_doc"))
                .where(F.col("n_docs") >= MIN_DOCS))


def in_doubling_batches(docs: int) -> tuple[int, Column]:
    """How many batches so many documents make, and the batch of a ``doc_id``.
    The first two have the same size, and each later one twice that of the one before."""
    doublings = max(0, ceil(log2(max(1, docs) / FIRST_BATCH)))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << doublings))
    return doublings + 1, F.when(share == 0, 0).otherwise(F.length(F.bin(share)))


def _without(lines: Column, places: Column) -> Column:
    """``lines`` but those at ``places``, which ascend: the slices between them."""
    def kept(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda place: place + 1))
        stops = F.concat(places, F.array(F.size(lines)))
        return F.flatten(F.zip_with(starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)))
    return F.element_at(F.transform(F.array(lines), kept), 1)  # splits the text once


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened ``text``, and ``n_lines`` and ``n_dropped``."""
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.coalesce("text", F.lit("")))
    batches, batch = in_doubling_batches(docs.count())
    # sorted, so that reading one batch skips the pages of the others
    keys = Stage(line_keys(docs).withColumn("batch", batch).sortWithinPartitions("batch"), "line-keys").df
    index = LineIndex()
    for number in range(batches):
        index.add(keys.where(F.col("batch") == number))

    frequent = broadcast_checked(Stage(index.frequent(), "frequent-lines"))
    surplus = Stage(keys.join(frequent, _KEY).where("doc_id <> last_doc").select("doc_id", "line"), "surplus-lines")
    dropped = surplus.df.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("_dropped"))
    dropped = broadcast_checked(surplus, dropped)
    lines = F.split("text", "\n")
    shorter = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(_without(lines, F.col("_dropped")), "\n"))
    return docs.join(dropped, "doc_id", "left").select(
        *[shorter.alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.size(lines).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("_dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines counted and dropped in each row of ``documents``."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"]).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
