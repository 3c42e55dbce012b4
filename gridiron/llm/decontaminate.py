r"""Benchmark passages in training documents, found by a positional index.

Words are runs of characters other than ASCII controls, punctuation and
spaces, with A-Z lower-cased.  A test item is searched window by window: each
10 consecutive words of it, or the whole item if it has fewer.

How it works:

1. One pass over the documents stores the postings - term, document, position
   - of the terms that occur in test items.  A term is a pair of neighbouring
   words (one word for items of a single word), since pairs are far rarer than
   words.
2. Each window starts from its three rarest terms.  Their postings, moved back
   by the term's offset, are the places where the window could begin.
3. The postings of all the window's terms are intersected with those places.
   All terms in place is an exact match.  All but two is a proximity match: a
   changed word breaks two neighbouring terms, so one of the three is left.

A common term of a window never opens a search unless most of its terms are as
common.  Null or empty documents and items have no words and match nothing;
repeated items each count.  Further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.text_columns import ascii_lower
from gridiron.sources.tables import read_table

WINDOW = 10
MISSING = 2  # terms out of place in a proximity match, of
NEAR_TERMS = 6  # at least so many

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS), "")


def _windows(items: DataFrame) -> DataFrame:
    """Distinct windows: ``window, n_words, items, terms(offset, term)``."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    windows = (words.select("item_id", "words", F.explode(starts).alias("start"))
               .select("item_id", F.slice("words", F.col("start"), F.lit(WINDOW)).alias("words"))
               .groupBy("words").agg(F.collect_set("item_id").alias("items")))
    pairs = F.transform(F.expr("sequence(0, size(words) - 2)"), lambda i: F.struct(
        i.alias("offset"), F.xxhash64(F.get("words", i), F.get("words", i + 1)).alias("term")))
    single = F.array(F.struct(F.lit(0).alias("offset"), F.xxhash64(F.get("words", F.lit(0))).alias("term")))
    return windows.select(F.xxhash64(F.concat_ws(" ", "words")).alias("window"), F.size("words").alias("n_words"),
                          "items", F.when(F.size("words") > 1, pairs).otherwise(single).alias("terms"))


def _postings(docs: DataFrame, terms: DataFrame, with_single_words: bool) -> DataFrame:
    """Places of ``terms``; the last place of each document is always listed,
    with ``n_words``, the document's length."""
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    placed = words.select("doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
    following = F.get("words", F.col("pos") + 1)
    last = F.when(following.isNull(), F.size("words"))
    pair = F.when(following.isNotNull(), F.xxhash64("word", following))
    placed = placed.select("doc_id", "pos", last.alias("n_words"), pair.alias("term"), "word")
    found = placed.join(terms.withColumn("known", F.lit(True)), "term", "left")
    found = found.where("known or n_words is not null").select(
        "doc_id", "pos", "n_words", F.when(F.col("known"), F.col("term")).alias("term"))
    if with_single_words:
        single = placed.select("doc_id", "pos", F.lit(None).cast("int").alias("n_words"),
                               F.xxhash64("word").alias("term"))
        found = found.union(single.join(terms, "term").select(*found.columns))
    return found


def passages(docs: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Document lengths ``doc_id, n_words``, and windows found:
    ``doc_id, start, n_words, items, exact``.

    ``docs`` has a unique ``doc_id`` and a ``text``, ``items`` an ``item_id``
    and a ``text``.
    """
    windows = Stage(_windows(items), "test-windows").df
    listed = windows.select("window", "n_words", F.size("terms").alias("n_terms"), F.inline("terms"))
    single = not windows.where("n_words = 1").isEmpty()
    terms = broadcast_checked(Stage(listed.select("term").distinct(), "test-terms"))
    index = Stage(_postings(docs, terms, single), "postings").df
    places = index.where("term is not null").select("doc_id", "pos", "term")

    rarest = Window.partitionBy("window").orderBy("count", "offset")
    first = (listed.join(places.groupBy("term").count(), "term")
             .withColumn("rank", F.row_number().over(rarest)).where(F.col("rank") <= MISSING + 1))
    begins = (places.join(first.select("term", "offset", "window"), "term")
              .select("doc_id", (F.col("pos") - F.col("offset")).alias("start"), "window").distinct())
    wanted = (begins.join(windows, "window")
              .select("doc_id", "start", "window", F.size("terms").alias("n_terms"), F.inline("terms"))
              .withColumn("pos", F.col("start") + F.col("offset")))
    found = (wanted.join(places, ["doc_id", "pos", "term"])
             .groupBy("doc_id", "start", "window", "n_terms").agg(F.count("*").alias("in_place"))
             .where((F.col("in_place") == F.col("n_terms"))
                   | ((F.col("n_terms") >= NEAR_TERMS) & (F.col("in_place") >= F.col("n_terms") - MISSING)))
             .select("doc_id", "start", "window", (F.col("in_place") == F.col("n_terms")).alias("exact")))
    lengths = index.where("n_words is not null").select("doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"))
    return lengths, found.join(windows.select("window", "n_words", "items"), "window").drop("window")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near``.

    ``n_hit`` counts words inside exact matches, ``n_items`` the items that
    they come from, and ``n_near`` proximity matches that aren't exact.
    """
    lengths, found = passages(docs, items)
    found = Stage(found, "test-passages").df
    exact = found.where("exact")
    hits = (exact.select("doc_id", F.explode(F.expr("sequence(start, start + n_words - 1)")).alias("pos"))
            .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    sources = (exact.select("doc_id", F.explode(F.col("items").cast("array<string>")).alias("item")).distinct()
               .groupBy("doc_id").agg(F.count("*").alias("n_items"), F.sort_array(F.collect_list("item")).alias("names")))
    near = found.where("not exact").groupBy("doc_id").agg(F.count("*").alias("n_near"))
    count = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_hit", "n_items", "n_near")]
    names = F.coalesce(F.array_join("names", ","), F.lit(""))
    return (lengths.join(hits, "doc_id", "left").join(sources, "doc_id", "left").join(near, "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), count[0], count[1],
                    F.sha2(names, 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), count[2]))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of ``benchmark`` in each row of ``documents``."""
    return contamination(read_table(spark, root, "documents", ["doc_id", "text"]),
                         read_table(spark, root, "benchmark", ["item_id", "text"]))
