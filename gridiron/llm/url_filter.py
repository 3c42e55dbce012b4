"""Pages allowed or blocked by their URL.

Listed rules decide first.  A rule is a host and the start of a path; it fits
that host and its subdomains, and of several rules the longest decides.

The rest is learned from labelled documents: a page belongs to the document
whose number is the first one in its path, and documents of low quality or
toxic ones speak for blocking.  Spark's FP-growth mines the combinations of URL
parts that are frequent among labelled pages; those that lead to one verdict
with enough confidence and support become association rules.  Parts that always
come together are one item, so a long URL that many pages repeat has few
combinations; any of the item's parts stands for it.  A URL without a listed rule gets the verdict of its most confident association rule, or is
allowed if none fits.

URLs of the same parts (numbers count as equal) are judged once: the parts of
each distinct combination look up the rules through an inverted index, part by
part, and a rule fits when all its parts were found.

Labels that are null or name no page teach nothing; without labels there are no
association rules.  A null URL, or one without ``://``, has an empty host and path and no parts.
An empty table gives an empty result.  Further columns are ignored.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.text_columns import ascii_lower
from gridiron.sources.tables import read_table

#: Verdict, host and start of the path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

MIN_COUNT = 20  # labelled URLs that hold a combination, however many there are
MIN_CONFIDENCE = 0.8
MAX_PARTS = 3  # of a rule
SAMPLE = 1_000_000  # most labelled URLs that rules are mined from


def host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    after = F.coalesce(after, F.lit(""))
    return (ascii_lower(F.regexp_extract(after, "^[^/?#]*", 0)),
            F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1))


def listed_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """``rule`` and ``verdict`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_parts(host: Column, path: Column) -> Column:
    """Distinct parts: the host's last labels one by one and its first label,
    and the path's words, with every number as ``0``."""
    labels = F.split(host, r"\.")
    number = F.regexp_replace(ascii_lower(path), "[0-9]+", "0")
    parts = F.concat(F.transform(labels, lambda x: F.concat(F.lit("host:"), x)),
                     F.transform(F.split(number, "[^0-9a-z]+"), lambda x: F.concat(F.lit("path:"), x)))
    return F.array_sort(F.array_distinct(F.filter(parts, lambda p: ~p.isin("host:", "path:"))))


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``parts`` and ``verdict`` of the pages whose documents have labels."""
    number = F.regexp_extract("path", "/([0-9]{1,18})(?![0-9])", 1).try_cast("bigint")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = labels.select("doc_id", F.when(good, "allow").otherwise("block").alias("verdict"), "quality", "toxic")
    return (pages.select("parts", number.alias("doc_id")).join(labels.dropna(), "doc_id")
            .select("parts", "verdict"))


def url_items(labelled: DataFrame) -> DataFrame:
    """``part, item`` of the parts in at least ``MIN_COUNT`` of the ``labelled`` URLs,
    which have a ``url_id`` and ``parts``.  Parts of exactly the same URLs share an
    item: their numbers of URLs and two sums of the URLs' hashes are equal."""
    held = labelled.select("url_id", F.explode("parts").alias("part")).groupBy("part").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("url_id")).alias("a"),
        F.sum(F.hash("url_id").cast("bigint")).alias("b"))
    return held.where(F.col("n") >= MIN_COUNT).select("part", F.hex(F.xxhash64("n", "a", "b")).alias("item"))


def with_items(labelled: DataFrame, items: DataFrame) -> DataFrame:
    """``labelled`` URLs with their items as ``parts``."""
    held = (labelled.select("url_id", F.explode("parts").alias("part")).join(items, "part")
            .groupBy("url_id").agg(F.collect_set("item").alias("items")))
    return labelled.join(held, "url_id", "left").select(
        F.coalesce("items", F.array().cast("array<string>")).alias("parts"), "verdict")


def association_rules(labelled: DataFrame) -> DataFrame:
    """``rule_id, parts, verdict, confidence, support`` mined from URLs with
    ``parts`` and a ``verdict``."""
    support = MIN_COUNT / max(MIN_COUNT, labelled.count())
    items = F.array_append("parts", F.concat(F.lit("verdict:"), F.col("verdict")))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=MIN_CONFIDENCE).fit(
        labelled.select(items.alias("items")))
    rules = (model.associationRules.where(F.element_at("consequent", 1).startswith("verdict:"))
             .where(F.size("antecedent") <= MAX_PARTS))
    parts = F.array_sort("antecedent")
    return rules.select(F.xxhash64(parts).alias("rule_id"), parts.alias("parts"),
                        F.substring(F.element_at("consequent", 1), 9, 9).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for each of ``pages``.

    ``rule`` is the listed rule, ``confidence`` that of the association rule.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = (pages.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
             .withColumn("parts", url_parts(F.col("host"), F.col("path")))
             .withColumn("form", F.xxhash64("parts")))

    labelled = Stage(labelled_pages(pages, labels), "labelled-urls").df.withColumn("url_id", F.monotonically_increasing_id())
    share = min(1.0, SAMPLE / max(labelled.count(), 1))
    labelled = labelled.where(F.pmod(F.xxhash64("url_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    items = Stage(url_items(labelled), "url-items").df
    mined = Stage(association_rules(with_items(labelled, items)), "url-rules").df
    forms = pages.where("listed is null").groupBy("form").agg(F.first("parts").alias("parts"))
    index = mined.select("rule_id", F.size("parts").alias("n"), "verdict", "confidence", "support", F.explode("parts").alias("item"))
    fitting = (forms.select("form", F.explode("parts").alias("part")).join(items, "part").select("form", "item").distinct()
               .join(index, "item")
               .groupBy("form", "rule_id", "verdict", "n", "confidence", "support").count().where("count = n"))
    surest = Window.partitionBy("form").orderBy(F.desc("confidence"), F.desc("n"), F.desc("support"), "rule_id")
    judged = Stage(fitting.withColumn("rank", F.row_number().over(surest)).where("rank = 1")
                   .select("form", F.col("verdict").alias("learned"), "confidence"), "judged-urls")
    judged = broadcast_checked(judged)
    return (pages.join(judged, "form", "left")
            .select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                    F.coalesce("listed.verdict", "learned", F.lit("allow")).alias("verdict"),
                    F.when(F.col("listed").isNull(), F.col("confidence")).alias("confidence")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the URL of each row of ``pages``."""
    return judge_urls(read_table(spark, root, "pages", ["page_id", "url"]),
                      read_table(spark, root, "labels", ["doc_id", "quality", "toxic"]))
