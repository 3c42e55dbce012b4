r"""Secrets in document texts: known key formats and strings of high entropy.

Known formats are assignments (``password = ...``, at least 12 characters),
access key ids (``AKIA...``, at least 18) and lower-case hexadecimal strings
(at least 16).

Other secrets are found by entropy.  Candidates are runs of 20 or more
characters of the base-64 and URL-safe alphabets.  A window of 20 characters
slides over each candidate; one character enters and one leaves, so the counts
and the sum of ``n * log2(n)`` change in two places only.  The candidate's
highest window entropy is held against the limit of its character class.  An
allow-list suppresses what looks random but isn't secret: plain words, numbers
and domain names, and values marked as examples.  A candidate that looks like a
path is cut at its plain segments, and what is left between them is measured, so
tokens in URLs and base-64 keys with slashes are found.

Spans are written ``kind:start:end`` in characters from 0, the end exclusive,
ordered by start.  A null or empty text has none.  Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.sources.tables import read_table

_ASSIGN = (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"
           r"|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")

#: Kind, pattern, the group whose length counts, its least length, and words
#: (lower-case) of which a text with such a secret holds one.
FORMATS = (
    ("assign", _ASSIGN, 1, 12, ("passw", "secret", "token", "apikey", "api_key")),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18, ("akia",)),
    ("hex", r"[0-9a-f]{16,}", 0, 16, ()),
)

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: Character classes, narrowest first, and the bits per character from which a
#: window of 20 is taken for random.
ENTROPY_LIMITS = (("^[0-9A-F-]+$", 3.2), ("^[0-9A-Z=-]+$", 3.5), ("^[0-9a-z_-]+$", 3.6), ("", 3.8))

#: Candidates that aren't secrets.
ALLOWED = (
    r"^[^0-9]*$|^[^A-Za-z]*$",  # words or numbers only
    r"(?i)example|sample|placeholder|x{6}",
)

PATH = r"^/|(?:/[a-z]+){2}"
_PLAIN = r"(?:v[0-9]+|(?=[^/]{3})(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[-_=]++)++)(?:/|$)"
#: Neighbouring segments of a path that aren't made of words and numbers.
SEGMENTS = rf"(?:^/+|(?<![^/]))(?!/|{_PLAIN})[^/]+(?:/(?!{_PLAIN})[^/]*)*"


_HITS = "cast(array() as array<struct<kind:string,gap:int,text:string>>)"


def _hits(text: Column, kind: str, pattern: str, possible: Column) -> Column:
    """Leftmost matches that don't overlap, each with the length of the gap before it."""
    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
    found = F.transform(pairs, lambda p: F.struct(
        F.lit(kind).alias("kind"), F.char_length(p["gap"]).alias("gap"), p["hit"].alias("text")))
    return F.when(possible, found).otherwise(F.expr(_HITS))


def _end(start: Column | int, number: str, *within: str) -> Column:
    """Where a match ends: matches and the gaps between them add up to the places."""
    so_far = Window.partitionBy("doc_id", *within).orderBy(number)
    return (start + F.sum(F.col("hit.gap") + F.char_length("hit.text")).over(so_far)).cast("int")


def _weight(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(F.lit(0.0))


def peak_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``WINDOW``
    consecutive characters."""
    def highest(codes: Column) -> Column:
        def slide(done: Column, i: Column) -> Column:
            return _once(F.struct(F.get(codes, i).alias("enters"), F.coalesce(F.get(codes, i - WINDOW), F.lit(0)).alias("leaves")),
                         lambda at: _slid(done, i, at["enters"], at["leaves"]))

        start = F.struct(F.array_repeat(F.lit(0), len(_SYMBOLS) + 1).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(0.0).alias("peak"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, slide, lambda done: done["peak"])

    return _once(F.transform(F.split(text, ""), lambda c: F.instr(F.lit(_SYMBOLS), c)), highest)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _slid(done: Column, i: Column, enters: Column, leaves: Column) -> Column:
    """The window's counts, sum and peak after one character came and one went."""
    more, less = F.get(done["counts"], enters), F.get(done["counts"], leaves)
    change = F.when(enters == leaves, 0.0).otherwise(
        _weight(more + 1) - _weight(more)
        + F.when(leaves > 0, _weight(less - 1) - _weight(less)).otherwise(0.0))
    counts = F.transform(done["counts"], lambda n, k: n + (k == enters).cast("int")
                         - ((k == leaves) & (leaves > 0)).cast("int"))
    total = done["total"] + change
    bits = F.when(i >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(F.lit(0.0))
    return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(done["peak"], bits).alias("peak"))


def _is_random(text: Column) -> Column:
    limit = F.lit(ENTROPY_LIMITS[-1][1])
    for pattern, bits in reversed(ENTROPY_LIMITS[:-1]):
        limit = F.when(text.rlike(pattern), bits).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(allowed, False).otherwise(peak_entropy(text) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, and ``known`` and ``random``: arrays of spans
    ``start, end, kind, text``.  Random strings don't overlap known ones.

    ``docs`` has a unique ``doc_id`` and a ``text``.  Every match is a row of its
    own, so the time grows in proportion to their number.
    """
    text, low = F.col("text"), F.lower("text")
    found = [_hits(text, kind, pattern, reduce(Column.__or__, [low.contains(w) for w in words]) if words else text.rlike(pattern))
             for kind, pattern, _, _, words in (*FORMATS, ("candidates", CANDIDATE, 0, WINDOW, ()))]
    hits = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", F.posexplode_outer(F.concat(*found)).alias("number", "hit")).repartition("doc_id")
            .withColumn("kind", F.col("hit.kind")).withColumn("end", _end(F.lit(0), "number", "kind")))

    # A candidate that looks like a path is cut at its plain segments.
    text = F.col("hit.text")
    is_path = (F.col("kind") == "candidates") & text.rlike(PATH) & ~text.rlike(ALLOWED[-1])
    whole = F.array(F.struct("kind", F.lit(0).alias("gap"), text.alias("text")))
    pieces = F.when(is_path, _hits(text, "candidates", SEGMENTS, F.lit(True))).otherwise(whole)
    spans = (hits.select("doc_id", "number", "kind", (F.col("end") - F.char_length(text)).alias("begin"),
                         F.posexplode_outer(pieces).alias("piece", "hit"))
             .withColumn("end", _end(F.col("begin"), "piece", "number"))
             .withColumn("start", F.col("end") - F.char_length("hit.text")))

    long_enough = F.char_length(text) >= WINDOW
    for kind, pattern, group, least, _ in FORMATS:
        value = F.regexp_extract(text, pattern, group) if group else text
        long_enough = F.when(F.col("kind") == kind, F.char_length(value) >= least).otherwise(long_enough)
    known = long_enough & (F.col("kind") != "candidates")
    spans = spans.withColumn("known", F.coalesce(known, F.lit(False)))
    doc, so_far = Window.partitionBy("doc_id"), (Window.unboundedPreceding, Window.currentRow)
    before = F.max(F.when(F.col("known"), F.col("end"))).over(doc.orderBy("start", "end", F.desc("known")).rowsBetween(*so_far))
    after = F.min(F.when(F.col("known"), F.col("start"))).over(
        doc.orderBy(F.desc("start"), F.desc("end")).rowsBetween(*so_far))
    apart = ((F.col("kind") == "candidates") & long_enough & (F.coalesce("before", F.lit(0)) <= F.col("start"))
             & (F.coalesce("after", F.col("end")) >= F.col("end")))
    span = lambda kind: F.struct("start", "end", kind.alias("kind"), text.alias("text"))
    return (spans.withColumn("before", before).withColumn("after", after).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("known"), span(F.col("kind"))))).alias("known"),
        F.sort_array(F.collect_list(F.when(F.when(apart, _is_random(text)), span(F.lit("entropy"))))).alias("random")))


def _written(spans: Column) -> Column:
    order = F.array(*[F.lit(name) for name, *_ in FORMATS], F.lit("entropy"))
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("span")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: s["span"]), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each row of ``documents``."""
    found = find_secrets(read_table(spark, root, "documents", ["doc_id", "text"]))
    count = [(F.size("known") - F.size(F.array_remove("known.kind", kind))).cast("bigint").alias(f"n_{kind}")
             for kind, *_ in FORMATS]
    return found.select("doc_id", *count, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.concat("known", "random")).alias("spans"))
