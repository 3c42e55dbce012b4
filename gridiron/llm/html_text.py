"""Main text of web pages, read with a wrapper inferred for each host.

Pages of one host come from the same template.  A wrapper is a regular
expression without alternatives over a page's tags and text slots, inferred by
aligning the token streams of some of the host's pages: tags that all pages have
once and in the same order are its fixed parts.  Where streams differ between two
fixed parts, the mismatch becomes a group: optional if some page has nothing
there, repeated if some page has a token several times.

Every page of the host is then matched with the wrapper.  A text block that stands
after the same fixed tag, word for word, on nearly all of them belongs to the
template and is left out, unless it is in an article; this takes ``MIN_PAGES``
pages.  A page of nothing else keeps its text.  A fixed part that a page lacks is
skipped.

Menus, headers, footers, forms and other elements with such tags are left out too,
but for those that hold the main part or the first article, and headers inside an
article, which hold its title.  Classes, ids and roles are a hint only, for what
differs from page to page, such as adverts and comments: they never remove the body,
nor an element that is or holds the main part, the first article or a top heading,
nor all of a page's text.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by newlines.  A null or empty page has no text.  A null URL
has the host "".  An empty table gives an empty result; further columns are
ignored.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridiron.llm.staging import Stage, broadcast_checked
from gridiron.llm.url_filter import host_and_path
from gridiron.sources.tables import read_table

PAGES_PER_HOST = 12  # aligned to infer a wrapper
MIN_PAGES = 2  # of a host, to tell its template from its texts
NEARLY_ALL = 0.9  # of a host's pages; some are cut off
WRAPPER_BROADCAST = 20_000  # most hosts whose wrappers are sent to every executor

#: The rest of a tag; a quoted value may hold ">".
_INSIDE = r"""(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg)\b{_INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|</?[a-z!?]{_INSIDE}(?:>|\Z)|[^<]+|<", re.S | re.I)
_NAME = re.compile(r"<(/?)([a-zA-Z!?][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_TAGS = set("nav header footer aside form button select dialog menu iframe head".split())
HEAD_TAGS = set("base head html link meta".split())  # a head ends at any other
NEVER_ASIDE = set("html body main article".split())
ASIDE_NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer header menu nav navbar navigation newsletter notice notices popup promo related "
                  "replies reply respond share sharing sidebar social sponsor sponsored subscribe widget".split())


@dataclass
class Token:
    """A tag, or a text slot if ``tag`` is empty."""

    tag: str
    text: str = ""
    aside: bool = False
    hint: bool = False

    @property
    def name(self) -> str:
        return self.tag.lstrip("/").split(".")[0]

    @property
    def closing(self) -> bool:
        return self.tag.startswith("/")


def tokens(page: str) -> list[Token]:
    """Tags with their classes and ids, and texts, without comments, scripts and
    styles."""
    found = []
    for match in _TOKEN.finditer(page):
        part = match[0]
        if match[1] or part.startswith(("<!", "<?")):
            continue
        if name := _NAME.match(part):
            names = [x for groups in _ATTRIBUTE.findall(part) for x in " ".join(groups).lower().split()]
            tag = name[2].lower()
            hint = tag not in NEVER_ASIDE and any(w in ASIDE_NAMES for n in names for w in re.split(r"[-_\d]+", n))
            found.append(Token(".".join([name[1] + tag, *names]), aside=tag in ASIDE_TAGS, hint=hint))
        elif part.strip() or not found or not found[-1].tag:
            found.append(Token("", part))
        else:
            found.append(Token("", " "))
    return found


def element_ends(page: list[Token]) -> dict[int, int]:
    """The place after each closed element by the place of its opening tag."""
    opened, ends = defaultdict(list), {}
    for place, token in enumerate(page):
        name = token.name
        if not name and opened["head"] and token.text.strip():
            ends.update((first, place) for first in opened.pop("head"))
        if not name or name in VOID:
            continue
        if opened["p"] and name != "p" and name not in INLINE or name == "p" and not token.closing:
            ends.update((first, place) for first in opened.pop("p", ()))
        if opened["head"] and name not in HEAD_TAGS:
            ends.update((first, place) for first in opened.pop("head"))
        if not token.closing:
            opened[name].append(place)
        elif opened[name]:
            ends[opened[name].pop()] = place + 1
    return ends


def main_slots(page: list[Token], hints: bool = True) -> Iterator[tuple[int, Token, bool]]:
    """Tokens outside menus, adverts and the like, with their places, and whether
    they are in an article."""
    ends, after, article = element_ends(page), 0, 0
    opened = lambda *names: [place for place, t in enumerate(page) if not t.closing and t.name in names]
    holders = sorted(opened("main") + opened("article")[:1])
    core = sorted(holders + opened("h1"))
    holds = lambda places, place, end: bisect_left(places, place) < bisect_left(places, end)
    for place, token in enumerate(page):
        if place < after:
            continue
        if not token.closing and token.name not in VOID:
            end = ends.get(place, len(page))
            title = token.name == "header" and place < article
            if (token.aside and not title and not holds(holders, place, end)
                    or hints and token.hint and not holds(core, place, end)):
                after = end
                continue
            if token.name == "article":
                article = max(article, end)
        yield place, token, place < article


@dataclass
class Wrapper:
    """Fixed tags in order, and what may stand after each."""

    fixed: list[str]
    groups: list[Counter] = field(default_factory=list)

    def match(self, page: list[Token]) -> list[int | None]:
        """The place of each fixed tag in a page; null where the page lacks it."""
        where = defaultdict(list)
        for place, token in enumerate(page):
            where[token.tag].append(place)
        places, at = [], 0
        for tag in self.fixed:
            later = where[tag][bisect_left(where[tag], at):][:1] if tag in where else []
            places.append(later[0] if later else None)
            at = later[0] + 1 if later else at
        return places

    def blocks(self, page: list[Token]) -> list[tuple[int | None, str]]:
        """The page's text blocks, each with a hash of its words and the fixed tag
        before it, or None for those of an article, which are never template."""
        places = [(place, i) for i, place in enumerate(self.match(page)) if place is not None]
        found = []
        for place, block, inside in text_blocks(page):
            if inside:
                found.append((None, block))
                continue
            before = bisect_right(places, (place,))
            group = places[before - 1][1] if before else -1
            key = blake2b(f"{group} {block}".encode("utf-8", "replace"), digest_size=8).digest()
            found.append((int.from_bytes(key, "big", signed=True), block))
        return found

    def expression(self) -> str:
        """The wrapper as a regular expression over tags and ``#`` for texts."""
        written = []
        for tag, group in zip(self.fixed, self.groups):
            written.append(f"<{tag}>")
            if group:
                inside = "".join(f"<{t}>?" if t else "#?" for t in group if t is not None)
                written.append(f"({inside}){'*' if max(group.values()) > 1 else '?'}")
        return "".join(written)


def infer(pages: list[list[Token]]) -> Wrapper:
    """Align the pages one after the other."""
    fixed: list[str] | None = None
    for page in pages:
        count = Counter(t.tag for t in page)
        once = [t.tag for t in page if t.tag and count[t.tag] == 1]
        if fixed is None:
            fixed = once
        else:
            same = SequenceMatcher(None, fixed, once, autojunk=False).get_matching_blocks()
            fixed = [tag for block in same for tag in fixed[block.a:block.a + block.size]]
    wrapper = Wrapper(fixed or [], [Counter() for _ in fixed or []])
    for page in pages:
        places = wrapper.match(page)
        ends = [*places[1:], len(page)]
        for group, first, last in zip(wrapper.groups, places, ends):
            group |= Counter(t.tag for t in page[first + 1:last])
    return wrapper


def text_blocks(page: list[Token]) -> list[tuple[int, str, bool]]:
    """Text blocks outside menus, adverts and the like, with their places, and
    whether they are in an article.  Names that would leave no text don't count."""
    return _joined(main_slots(page)) or _joined(main_slots(page, hints=False))


def _joined(slots: Iterator[tuple[int, Token, bool]]) -> list[tuple[int, str, bool]]:
    found, first, inside, parts = [], 0, False, []
    for place, token, in_article in [*slots, (0, Token("/html"), False)]:
        if not token.tag:
            first, inside = (first, inside) if parts else (place, in_article)
            parts.append(html.unescape(token.text))
        elif token.name == "br":
            parts += [" "] if parts else []
        elif token.name not in INLINE:
            if block := " ".join("".join(parts).split()):
                found.append((first, block, inside))
            parts = []
    return found


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host, fixed`` for each host of ``pages``, which
    has ``page_id``, ``host`` and ``html``."""
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = (pages.where(F.length("html") > 0).select("host", "page_id").withColumn("rank", F.row_number().over(order))
              .where(F.col("rank") <= PAGES_PER_HOST).select("page_id"))
    chosen = broadcast_checked(Stage(chosen, "wrapper-pages"))

    def one_host(group: pd.DataFrame) -> pd.DataFrame:
        wrapper = infer([tokens(page) for page in group["html"]])
        return pd.DataFrame({"host": [group["host"].iloc[0]], "fixed": [wrapper.fixed]})

    return (pages.join(chosen, "page_id").select("host", "html").groupBy("host")
            .applyInPandas(one_host, "host string, fixed array<string>"))


def _block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each different block of a page, and 0 for the page itself."""
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            hosts, keys = [], []
            for host, page, fixed in zip(*(part.column(name).to_pylist() for name in ("host_id", "html", "fixed"))):
                if blocks := Wrapper(fixed or []).blocks(tokens(page or "")):
                    found = {key for key, _ in blocks if key is not None}
                    keys += [0, *found]
                    hosts += [host] * (len(found) + 1)
            yield pa.record_batch({"host_id": pa.array(hosts, pa.int64()), "key": pa.array(keys, pa.int64())})


def template_texts(fitted: DataFrame) -> DataFrame:
    """``host_id, template``: hashes of the blocks that nearly all pages of a host
    share, from all pages with their ``host_id``, ``html`` and ``fixed`` tags."""
    keys = fitted.select("host_id", "html", "fixed").mapInArrow(_block_keys, "host_id bigint, key bigint")
    shared = Stage(keys.groupBy("host_id", "key").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_PAGES), "shared-texts")
    hosts = shared.df.where("key = 0").select("host_id", F.col("n").alias("n_pages"))
    return (shared.df.where("key <> 0").join(broadcast_checked(shared, hosts), "host_id")
            .where(F.col("n") >= NEARLY_ALL * F.col("n_pages")).groupBy("host_id").agg(F.collect_list("key").alias("template")))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            texts = []
            for page, fixed, template in zip(*(part.column(name).to_pylist() for name in ("html", "fixed", "template"))):
                blocks, known = Wrapper(fixed or []).blocks(tokens(page or "")), set(template or [])
                texts.append("\n".join([block for key, block in blocks if key not in known] or [block for _, block in blocks]))
            yield pa.record_batch({"page_id": part.column("page_id"), "url": part.column("url"), "text": pa.array(texts, pa.string())})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of ``pages`` with a unique ``page_id``, a
    ``url`` and ``html``."""
    pages = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    wrappers = Stage(host_wrappers(pages), "wrappers")
    fitted = (pages.join(broadcast_checked(wrappers, rows=WRAPPER_BROADCAST), "host", "left")
              .withColumn("host_id", F.xxhash64("host")).drop("host"))
    templates = Stage(template_texts(fitted), "templates")
    fitted = fitted.join(broadcast_checked(templates, rows=WRAPPER_BROADCAST), "host_id", "left").drop("host_id")
    texts = fitted.mapInArrow(_texts, fitted.select("page_id", "url").schema.add("text", "string"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each row of ``pages``."""
    return extract_text(read_table(spark, root, "pages", ["page_id", "url", "html"]))
