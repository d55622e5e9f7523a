"""Drop the boilerplate lines of a site: navigation, notices and slogans repeated on its pages.

For every host, each line's share of the host's pages is computed; lines
above a ratio are boilerplate there, and only there. All of it is DataFrame
code. Lines travel as 128-bit hashes, and counting combines them before the
shuffle, so neither a host that has a third of all pages nor a line that most
pages carry lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_RATIO, MIN_PAGES = 0.01, 5


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """What makes lines equal: their text without the spaces around it; null for a blank line."""
    return F.md5(F.nullif(F.trim(line), F.lit("")))


def boilerplate_lines(
    docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``host, line_key, n_pages, host_pages`` of every boilerplate line.

    Pages of one host with the same text count as one page: a page that was
    crawled a thousand times says nothing about the site's furniture.
    """
    keys = F.array_compact(F.array_distinct(F.transform(_lines(F.col(text)), _key)))
    pages = docs.filter(F.col(text).isNotNull()).select(F.col(host).alias("host"), F.md5(text).alias("page"), keys.alias("keys"))
    pages = pages.dropDuplicates(["host", "page"])
    totals = pages.groupBy("host").agg(F.count("page").alias("host_pages"))
    counts = pages.select("host", F.explode("keys").alias("line_key")).groupBy("host", "line_key")
    common = counts.agg(F.count("line_key").alias("n_pages")).filter(F.col("n_pages") >= min_pages)
    same_host = common["host"].eqNullSafe(totals["host"])
    return common.join(totals, same_host).select(common["host"], "line_key", "n_pages", "host_pages").filter(
        F.col("n_pages") > max_ratio * F.col("host_pages")
    )


def drop_boilerplate(
    docs: DataFrame, host: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with the boilerplate lines cut out of ``text``, and ``n_lines_dropped``.

    A line is boilerplate on a host when more than ``max_ratio`` of the
    host's distinct pages, and at least ``min_pages``, carry it. Lines are
    compared without the spaces around them; blank lines stay. Rows with a
    null host form one site. A null text stays null and an empty one empty,
    with no dropped lines. A page of nothing but boilerplate loses all of its
    lines, unless the host has the very same text more than once: that is a
    copied page rather than furniture, and stays whole. No row is dropped.
    """
    found = boilerplate_lines(docs, host, text, max_ratio, min_pages).select("host", "line_key")
    pages = docs.filter(F.col(text).isNotNull()).select(
        F.col(host).alias("_host"), F.md5(text).alias("_page"), F.explode(F.array_distinct(F.transform(_lines(F.col(text)), _key))).alias("_key")
    )
    hits = pages.join(found, F.col("_host").eqNullSafe(F.col("host")) & (F.col("_key") == F.col("line_key")))
    cuts = hits.groupBy("_host", "_page").agg(F.collect_set("_key").alias("_cut"), F.count("_key").alias("_hits"))
    rows = docs.select(F.struct("*").alias("row"), F.col(host).alias("_host"), F.md5(text).alias("_page"))
    same_page = rows["_host"].eqNullSafe(cuts["_host"]) & (rows["_page"] == cuts["_page"])
    lines = _lines(F.col("row")[text])
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_cut", _key(line)), F.lit(False)))
    copied = F.col("_hits") > F.size("_cut")  # each copy of the page adds every key once
    cleaned = rows.join(cuts, same_page, "left").select("row", lines.alias("lines"), F.when(F.col("_cut").isNotNull(), kept).alias("kept"), copied.alias("copied"))
    cut = F.coalesce(~F.col("copied") | F.exists("kept", lambda line: F.trim(line) != ""), F.lit(False))
    dropped = F.when(cut, F.size("lines") - F.size("kept")).otherwise(0).cast("long")
    row = F.col("row").withField(text, F.when(cut, F.array_join("kept", "\n")).otherwise(F.col("row")[text]))
    return cleaned.select(row.withField("n_lines_dropped", dropped).alias("row")).select("row.*")


def corpus_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in ``folder`` without each source's boilerplate lines."""
    return drop_boilerplate(spark.read.parquet(f"{folder}/documents.parquet"))
