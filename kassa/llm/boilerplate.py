"""Lines that a site repeats on many of its pages: menus, notices, footers.

Per host, the share of its pages that contain a line decides: above ``ratio`` the
line is boilerplate there, and goes from every page of that host.  The same line on
another host is judged by that host's pages.

Defined results: pages without a recognisable host, and hosts with fewer
than ``least`` pages that hold a line, lose nothing; null and empty pages have no lines; a
line repeated within a page counts once; a page row repeated counts as another page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import stored

RATIO = 0.3
LEAST_PAGES = 2  # a line of a single page is no repeat

_CODE = r"(?is)<!--.*?-->|<(script|style|noscript|template)\b.*?</\1\s*>"
_BLOCK = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|"
          r"main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def visible_lines(html: Column) -> Column:
    """The text blocks of a page in order, without markup, scripts and blank lines."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _CODE, " "), _BLOCK, "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, ratio: float = RATIO, least: int = LEAST_PAGES) -> DataFrame:
    """Add to ``pages`` (host, lines, ...) the columns ``host_pages`` and ``kept_lines``."""
    seen = pages.filter(F.col("host").isNotNull())
    hosts = seen.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    prints = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    lines = seen.select("host", F.explode(prints).alias("line")).groupBy("host", "line").agg(
        F.count(F.lit(1)).alias("pages"))
    # At most (lines per page) / ratio lines of a host can pass, so each list is short.
    common = lines.filter(F.col("pages") >= least).join(hosts, "host").filter(
        F.col("pages") / F.col("host_pages") > ratio).groupBy("host").agg(F.collect_list("line").alias("common"))
    # Stored, the sites have a known size: few are broadcast, and beside many, Spark can split a large site's pages.
    sites = stored(hosts.join(common, "host", "left"), "sites")
    judged = pages.join(sites, "host", "left")
    kept = F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    return judged.withColumn("kept_lines", F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept)).drop("common")


def clean_pages(pages: DataFrame, ratio: float = RATIO, least: int = LEAST_PAGES, id_column: str = "page_id",
                url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: id, ``host``, ``host_pages``, ``n_lines``, ``n_dropped`` and the remaining ``text``."""
    lines = stored(pages.select(F.col(id_column).alias("id"), host_of(F.col(url_column)).alias("host"),
                                visible_lines(F.col(html_column)).alias("lines")), "page_lines")
    cleaned = drop_site_lines(lines, ratio, least)
    return cleaned.select(F.col("id").alias(id_column), "host", "host_pages", F.size("lines").alias("n_lines"),
                          (F.size("lines") - F.size("kept_lines")).alias("n_dropped"),
                          F.array_join("kept_lines", "\n").alias("text"))
