"""Pages as they are written in practice, and URLs that many pages repeat; both are
made up for the tests."""
import pytest

from gridiron.llm.html_text import extract_text
from gridiron.llm.url_filter import judge_urls

PAGES = "page_id bigint, url string, html string"

PLAIN = {
    "a head that isn't closed": ("<html><head><meta charset=utf-8><body><nav>Menu</nav><article><p>One<p>Two</article>", "One\nTwo"),
    "a head without body": ("<head><link href=x>Body text", "Body text"),
    "a page inside a form": ("<form action=/><nav>Menu</nav><article><p>Text</p></article><input></form>", "Text"),
    "text with the class of an aside": ('<div class="widget-notice"><p>Body text</p></div>', "Body text"),
    "a quoted bracket": ('<img alt="a > b">Body text', "Body text"),
    "a stray quote": ("<p title=don't>It's</p><p a='>'>here</p>", "It's\nhere"),
    "the title in the article's header": ("<header>Site</header><article><header><h1>Title</h1></header><p>Text</article>", "Title\nText"),
}


@pytest.mark.parametrize("copies", [1, 4, 5])
def test_pages_of_practice(spark, copies):
    rows = [(i * 10 + k, f"http://{i}.test/{k}", page) for i, (page, _) in enumerate(PLAIN.values()) for k in range(copies)]
    found = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    for i, (name, (_, text)) in enumerate(PLAIN.items()):
        assert {found[i * 10 + k] for k in range(copies)} == {text}, name


@pytest.mark.parametrize("copies", [2, 4, 5, 10])
def test_repeated_blocks_stay_in_articles_only(spark, copies):
    page = "<div>Welcome</div><article><h2>Summary</h2><p>Text {}</p></article><div>Imprint</div>"
    rows = [(i, f"http://a.test/{i}", page.format(i)) for i in range(copies)]
    for row in extract_text(spark.createDataFrame(rows, PAGES)).collect():
        assert row["text"] == f"Summary\nText {row['page_id']}"


def test_long_repeated_urls_are_mined(spark):
    long = "http://blog.test/" + "/".join(f"part{chr(97 + i // 6)}{chr(97 + i % 6)}" for i in range(40))
    rows = [(i, f"{long}/{i}") for i in range(1_000)] + [(1_000 + i, f"http://fine.test/{1_000 + i}") for i in range(100)]
    rows += [(5_000, "http://other.test/partaa"), (5_001, "http://other.example/else"), (5_002, None)]
    labels = spark.createDataFrame([(i, int(i >= 1_000), 0) for i in range(1_100)], "doc_id bigint, quality int, toxic int")
    found = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(rows, "page_id bigint, url string"), labels).collect()}
    assert {found[i] for i in range(1_000)} == {"block"} and {found[i] for i in range(1_000, 1_100)} == {"allow"}
    assert (found[5_000], found[5_001], found[5_002]) == ("block", "allow", "allow")
