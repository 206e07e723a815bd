import datetime as dt

from pyspark.sql import functions as F

from ordermill.functions.urls import resolve_url, web_address
from ordermill.plans import links
from ordermill.tables import Tables

# Reference and target on the page http://a/b/c/d;p?q, from RFC 3986, section 5.4; targets without their fragment.
NORMAL_AND_ABNORMAL = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g",
    "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q", "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y",
    ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x", "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/",
    "./": "http://a/b/c/", "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g", "/../g": "http://a/g",
    "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..", "..g": "http://a/b/c/..g", "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h", "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y",
    "g;x=1/../y": "http://a/b/c/y", "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g", "http:g": "http:g",
}


def test_references_resolve_as_defined(spark):
    rows = spark.createDataFrame(list(NORMAL_AND_ABNORMAL.items()), "reference string, target string")
    parts = resolve_url(F.col("reference"), F.lit("http://a/b/c/d;p?q"))
    resolved = F.concat(*[parts[name] for name in ("scheme", "authority", "path", "query")])
    assert {row.reference: row.resolved for row in rows.select("reference", resolved.alias("resolved")).collect()} == NORMAL_AND_ABNORMAL


def test_normal_form_of_addresses(spark):
    expected = {
        "HTTPS://User:Pw@Example.ORG:8080?Q#f": ("https://User:Pw@example.org:8080/?Q", "example.org"),
        "http://[2001:DB8::1]:80/A": ("http://[2001:db8::1]:80/A", "[2001:db8::1]"),
        "http://a/b/../..": ("http://a/", "a"), "http://a//b/./": ("http://a//b/", "a"), "http://a/x\ny": ("http://a/x\ny", "a"),
        "http:///x": None, "mailto:x@y.z": None, "x/y": None, "": None,
    }
    rows = spark.createDataFrame([(url,) for url in expected], "url string")
    got = rows.select("url", web_address(resolve_url(F.col("url"), F.col("url"))).alias("address")).collect()
    assert {row.url: row.address and tuple(row.address) for row in got} == expected


PAGES = [
    (1, "https://a.test/p/q", 1, "<a href=gone>old</a>"),
    (2, "https://a.test/p/q", 2, "<a href='../new'>1</a><a href='/new#part'>2</a><a href='HTTPS://B.test'>3</a><a>4</a><a href='mailto:x'>5</a>"),
    (3, "https://c.test", 1, "<a href=' https://a.test/new '>1</a><a href='https://a.test/p/q?x'>2</a><a href=''>3</a><a href='HTTPS://A.test/p/q#z'>4</a>"),
]


def frontier(spark, pages):
    rows = [(page_id, url, dt.datetime(2024, 1, day), html) for page_id, url, day, html in pages]
    frame = spark.createDataFrame(rows, "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING")
    return {tuple(row) for row in links.crawl_frontier(spark, Tables(spark, frames={"scraped_page": frame})).collect()}


def test_frontier_holds_unfetched_targets_of_current_pages(spark):
    expected = {("https://a.test/new", "a.test", 2), ("https://b.test/", "b.test", 1), ("https://a.test/p/q?x", "a.test", 1)}
    assert frontier(spark, PAGES) == expected
    assert frontier(spark, [*PAGES, (4, "https://c.test", 5, PAGES[2][3])]) == expected
    assert frontier(spark, [*PAGES, (4, "https://B.test", 5, "")]) == {row for row in expected if row[1] != "b.test"}
    assert frontier(spark, []) == set()
