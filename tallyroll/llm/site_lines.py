"""Dropping boilerplate lines of websites.

A line is judged within its own site: the pages of a host that contain it, divided by all pages
of the host.  Sites rotate their menus, notices and ads among up to a few dozen variants, so each
stands on a few percent of the pages.  A line of an article stands on its own page and perhaps on
one that quotes it, however often other sites do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyroll.llm.tables import read_table

#: Share of a host's pages above which a line is boilerplate, and the pages it must stand on.
#: A fiftieth allows for some fifty variants in turn; on small sites the number of pages decides.
MAX_SHARE = 0.02
LEAST_PAGES = 3
#: Tasks that the pages of one host are spread over, at most, and the pages that each gets at least.
SPREAD = 64
SPREAD_PAGES = 64
#: Hosts that are spread: any other has less than one in so many of all pages.
LARGE_HOSTS = 1024

_BREAKS = (
    r"(?is)(?:\s*(?:<(script|style)\b.*?</\1\s*>|<!.*?>|\n"
    r"|</?(?:p|div|li|ul|ol|nav|h[1-6]|br|tr|td|th|table|article|section|aside|header|footer|title|head|body|html|meta|link|main|pre|blockquote)\b[^>]*>))+\s*"
)


def page_lines(html: Column) -> Column:
    """The lines of a page as a browser breaks them; markup within a line stays."""
    return F.filter(F.split(html, _BREAKS), lambda line: line != "")


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))


def drop_site_lines(pages: DataFrame, max_share: float = MAX_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """From rows of page_id, host and lines (array): page_id, host, text (the lines kept, one a
    row of text), n_lines and n_dropped.

    A line goes if it stands on at least ``least_pages`` pages of its host and on more than
    ``max_share`` of them; repeats within a page count once.  Null lines count as none, a null
    or empty host as a site of its own.  Repeated pages are pages like any other.
    """
    own = pages.select("page_id", F.coalesce("host", F.lit("")).alias("host"), F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    totals = own.groupBy("host").agg(F.count("*").alias("pages"))
    frequent = (
        own.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("with_line"))
        .filter(F.col("with_line") >= least_pages)
        .join(totals, "host")
        .filter(F.col("with_line") > max_share * F.col("pages"))
    )
    # At most (lines of an average page / max_share) for each host.
    boilerplate = frequent.groupBy("host").agg(F.collect_list("line").alias("boilerplate"))
    # Each share of a host's pages meets a copy of its boilerplate, so small hosts stay whole.
    large = F.broadcast(
        totals.filter(F.col("pages") >= 2 * SPREAD_PAGES).orderBy(F.desc("pages"), "host").limit(LARGE_HOSTS)
        .select("host", F.least(F.lit(SPREAD), F.floor(F.col("pages") / SPREAD_PAGES)).cast("int").alias("shares"))
    )
    shares = F.coalesce("shares", F.lit(1))
    spread = boilerplate.join(large, "host", "left").select("host", "boilerplate", F.explode(F.sequence(F.lit(0), shares - 1)).alias("share"))
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda line: ~F.array_contains("boilerplate", line)))
    dealt = own.join(large, "host", "left").withColumn("share", F.pmod(F.xxhash64("page_id", "lines"), shares).cast("int"))
    return dealt.join(spread, ["host", "share"], "left").withColumn("kept", kept).select(
        "page_id", "host", F.array_join("kept", "\n").alias("text"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_dropped"),
    )


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every crawled page without its site's boilerplate lines."""
    pages = read_table(spark, folder, "pages")
    return drop_site_lines(pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines")))
