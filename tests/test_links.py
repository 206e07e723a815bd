import datetime as dt

from ordermill.plans import links
from ordermill.sources.html import links_of
from ordermill.tables import Tables
from tests.helpers import rows_of


def test_anchor_rules():
    assert links_of("<a>x</a>") == [(None, "x")]
    assert links_of("<A HREF='u'><b>x</b></A>") == [("u", None)]
    assert links_of('<a href="u?a&amp;b">x <b>y</b></a>') == [("u?a&b", None)]
    assert links_of('<!-- <a href="c">c</a> --><script>var s = "<a href=s>s</a>";</script>') == []
    assert links_of("<a href=u>unclosed") == [("u", "unclosed")]
    assert links_of('<a href="e"></a><a href=x>a &lt; b</a>') == [("e", None), ("x", "a < b")]


def test_pages_in_parallel_match_the_parser(spark, sf):
    pages = Tables(spark, sf).scraped_page
    got = sorted(tuple(r) for r in rows_of(links.page_links(spark, sf)))
    expected = sorted((p.page_id, i, h, t) for p in pages.collect() for i, (h, t) in enumerate(links_of(p.html)))
    assert got == expected and got


def test_hosts_use_latest_fetch(spark):
    pages = spark.createDataFrame([
        (1, "https://a.test/p", dt.datetime(2024, 1, 1), '<a href="https://X.test/1">1</a><a href="/rel">r</a>'),
        (2, "https://a.test/p", dt.datetime(2024, 2, 1), '<a href="http://x.test:80/2">2</a><a href="ftp://y/">f</a>'),
        (3, "https://b.test/q", dt.datetime(2024, 1, 1), '<a href="https://x.test/3">3</a><a href="https://x.test/3">3</a>'),
    ], "page_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, html STRING")
    got = rows_of(links.link_hosts(spark, Tables(spark, frames={"scraped_page": pages})))
    assert [tuple(r) for r in got] == [("x.test", 3, 2)]
