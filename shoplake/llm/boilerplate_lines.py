"""Lines that a web site repeats on many of its pages.

Pages are grouped by host.  For each line, the number of the host's pages that
hold it is divided by the number of the host's pages; lines above a ratio are
boilerplate (menus, footers, notices) and are dropped from all pages of that
host.  The same line stays on hosts where it is rare.

A line counts once for a page.  No page's lines are regrouped: the few dropped
lines of a host, at most the lines of an average page divided by the ratio,
are joined to its pages.

Results for odd rows: a NULL or empty page has no lines; pages without a host
in their address keep all lines; a line must be on ``MIN_PAGES`` pages at
least, so a host's only page keeps all its lines; repeated rows count as pages;
an empty table gives an empty result.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.scratch import materialize

MAX_RATIO = 0.2
MIN_PAGES = 2

# What is never closed hides the rest of the page.
UNSEEN = r"(?is)<!--(?:.*?-->|.*)|<(script|style|title|template)\b(?:.*?</\1\s*>|.*)"
BREAKS = (
    r"(?i)</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
    r"pre|section|table|td|th|tr|ul)\b[^<>]*>"
)
TAGS = r"</?[A-Za-z][^<>]*>|<[!?][^<>]*>"
ENTITY = r"^(#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});"


def host(url: str = "url") -> Column:
    """The lower-case host of an address; NULL if it has none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))


def decoded(text: Column) -> Column:
    """Text with its character references, such as ``&amp;`` or ``&#233;``, replaced; unknown ones stay."""
    names = F.create_map(*[F.lit(x) for name, code in (name2codepoint | {"apos": 39}).items() for x in (name, chr(code))])

    def first(part: Column) -> Column:
        name = F.regexp_extract(part, ENTITY, 1)
        digits = F.when(F.lower(F.substring(name, 2, 1)) == "x", F.conv(F.substring(name, 3, 6), 16, 10)).otherwise(F.substring(name, 2, 7))
        code = F.when(name.startswith("#"), digits.try_cast("int"))
        code = F.when(code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), code)
        char = F.coalesce(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"), F.try_element_at(names, name))
        return F.coalesce(F.concat(char, F.substr(part, F.length(name) + 2)), F.concat(F.lit("&"), part))

    parts = F.split(text, "&")
    others = F.transform(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), first)
    return F.when(F.contains(text, F.lit("&")), F.concat(F.get(parts, F.lit(0)), F.array_join(others, ""))).otherwise(text)


def page_lines(html: str = "html") -> Column:
    """The lines of a page: its text between tags that start a new line, without blank ones."""
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, ""), BREAKS, "\n")
    lines = F.transform(F.split(F.regexp_replace(text, TAGS, ""), r"\s*\n\s*"), lambda x: F.trim(decoded(x)))
    return F.coalesce(F.array_remove(lines, ""), F.array().cast("array<string>"))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """For each ``host``, the hashes of its boilerplate lines.  ``pages`` holds ``host`` and ``lines``."""
    seen = pages.filter("host IS NOT NULL").select("host", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"))
    held = seen.select("host", F.explode(F.array_distinct("lines")).alias("line")).groupBy("host", "line").count()
    totals = materialize(seen.groupBy("host").agg(F.count("*").alias("pages")), "host-pages")
    often = held.filter(F.col("count") >= min_pages).join(totals, "host").filter(F.col("count") > max_ratio * F.col("pages"))
    return often.groupBy(F.col("host").alias("_host")).agg(F.collect_set("line").alias("_dropped"))


def without_boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Replace ``lines`` by those that are not boilerplate and add ``n_lines`` and ``n_dropped``."""
    dropped = materialize(boilerplate(pages, max_ratio, min_pages), "boilerplate")
    joined = pages.join(dropped, F.col("host") == F.col("_host"), "left")
    kept = F.when(F.col("_dropped").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: ~F.array_contains("_dropped", F.xxhash64(x)))
    )
    others = [c for c in pages.columns if c != "lines"]
    return joined.select(*others, F.size("lines").alias("n_lines"), kept.alias("lines")).withColumn(
        "n_dropped", F.col("n_lines") - F.size("lines")
    )


def pages_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The text of every web page without its site's boilerplate lines."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    lined = materialize(pages.select("page_id", host().alias("host"), page_lines().alias("lines")), "page-lines")
    return without_boilerplate(lined).select("page_id", "host", "n_lines", "n_dropped", F.array_join("lines", "\n").alias("text"))
