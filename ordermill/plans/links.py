"""Link jobs over stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions import host_of, strip_unicode_space
from ordermill.functions.urls import resolve_url, web_address
from ordermill.operators.dedup import pick_per_key
from ordermill.sources.html import extract_links
from ordermill.tables import tables_of


def page_links(spark: SparkSession, source) -> DataFrame:
    """Every hyperlink of every stored page (refetches included), in document order."""
    return extract_links(tables_of(spark, source).scraped_page)


def link_hosts(spark: SparkSession, source) -> DataFrame:
    """Links per target host, from the latest fetch of each URL only.

    ``links`` counts absolute http(s) links to the host; ``pages`` counts the
    distinct page URLs linking to it. The latest fetch per URL is chosen from the
    small columns, and only these pages are parsed.
    """
    pages = tables_of(spark, source).scraped_page
    latest = pick_per_key(pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])
    links = extract_links(pages.join(latest.select("page_id"), "page_id", "left_semi"), with_url=True)
    return (
        links.withColumn("host", host_of("href")).where(F.col("host").isNotNull())
        .groupBy("host").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("url").alias("pages"))
    )


def page_targets(pages: DataFrame) -> DataFrame:
    """``page_url``, ``url`` and ``host`` for every web address that the latest fetch of a page links to, once each."""
    latest = pick_per_key(pages.select("url", "fetched_at", "page_id"), ["url"], ["fetched_at", "page_id"])
    links = extract_links(pages.join(latest.select("page_id"), "page_id", "left_semi"), with_url=True).where("href is not null")
    target = web_address(resolve_url(strip_unicode_space("href"), F.col("url")))
    return links.select(F.col("url").alias("page_url"), target.alias("target")).where("target is not null").select(
        "page_url", "target.url", "target.host").distinct()


def crawl_frontier(spark: SparkSession, source) -> DataFrame:
    """Web addresses that stored pages link to but that were never fetched, with the number of pages linking to them.

    Links are resolved against the address of their page. Two addresses are the
    same if they differ in the case of scheme or host, in a fragment or in the
    slash of an empty path only. Links of replaced fetches don't count.
    """
    pages = tables_of(spark, source).scraped_page
    fetched = pages.select(web_address(resolve_url(F.col("url"), F.col("url")))["url"].alias("url")).distinct()
    # Counted first, so a target that most pages link to is one row when it meets the fetched addresses.
    wanted = page_targets(pages).groupBy("url", "host").agg(F.count(F.lit(1)).alias("pages"))
    return wanted.join(fetched, "url", "left_anti")
