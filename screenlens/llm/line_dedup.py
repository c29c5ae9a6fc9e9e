"""Drop lines that too large a share of a host's pages contain.

Pages are grouped by host. A line's ratio is the number of the host's pages that contain it over
all pages of the host. Pages with the same text count as one page, or copies of one page would make
all its lines boilerplate and lose their whole text. Lines above the ratio are site
boilerplate and go from every page of that host; the same line stays on hosts where it is rare.

Counts aggregate before the shuffle, so a host with a third of all pages spreads over all tasks.
The lines found per host are few: at most the mean number of lines per page divided by the ratio.

Defined cases: a null host is a host of its own; a null text counts as empty and comes back empty;
blank lines are never dropped; a line twice on a page counts once and both copies go; hosts with
under ``min_pages`` pages with a line keep it; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.llm.folders import new_folder
from screenlens.llm.words import SPACES


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(SPACES)))


def _keys(text: Column) -> Column:
    full = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return F.array_distinct(F.transform(full, _line_key))


def boilerplate_lines(
    pages: DataFrame, host: str, text: str = "text", max_ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """Per host, the keys of its boilerplate lines: ``host``, ``line_keys``."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    page = pages.select(F.col(f"`{host}`").alias("host"), F.xxhash64(body).alias("page"), _keys(body).alias("keys"))
    totals = page.groupBy("host", "page").agg(F.lit(1).alias("one")).groupBy("host").agg(F.count("*").alias("n_pages"))
    lines = (
        page.select("host", "page", F.explode("keys").alias("line_key"))
        .groupBy("host", "line_key", "page")
        .agg(F.lit(1).alias("one"))
        .groupBy("host", "line_key")
        .agg(F.count("*").alias("n_with"))
        .where(F.col("n_with") >= min_pages)
    )
    found = lines.alias("l").join(totals.alias("t"), F.col("l.host").eqNullSafe(F.col("t.host")))
    return (
        found.where(F.col("n_with") > max_ratio * F.col("n_pages"))
        .groupBy(F.col("l.host").alias("host"))
        .agg(F.collect_list("line_key").alias("line_keys"))
    )


def _judged(pages: DataFrame, host: str, text: str, max_ratio: float, min_pages: int) -> DataFrame:
    # Once written, the lines' size is known: Spark sends a small table to the texts, not the texts to it.
    address = new_folder(pages.sparkSession, "boilerplate-lines")
    boilerplate_lines(pages, host, text, max_ratio, min_pages).write.parquet(address)
    found = pages.sparkSession.read.parquet(address)
    rows = pages.select(F.struct("*").alias("doc"))
    joined = rows.join(found, F.col(f"doc.`{host}`").eqNullSafe(F.col("host")), "left")
    lines = F.split(F.coalesce(F.col(f"doc.`{text}`"), F.lit("")), "\n")
    keys = F.coalesce("line_keys", F.array().cast("array<bigint>"))
    return joined.select("doc", lines.alias("lines"), keys.alias("line_keys")).select(
        "doc",
        F.size("lines").cast("long").alias("n_lines"),
        F.filter("lines", lambda line: ~F.array_contains(F.col("line_keys"), _line_key(line))).alias("left"),
    )


def drop_boilerplate_lines(
    pages: DataFrame, host: str, text: str = "text", max_ratio: float = 0.1, min_pages: int = 2
) -> DataFrame:
    """All pages in the columns they came with, their text without the host's boilerplate lines."""
    judged = _judged(pages, host, text, max_ratio, min_pages).withColumn("left", F.array_join("left", "\n"))
    changed = {text: F.col("left"), "n_chars": F.length("left").cast("long")}
    return judged.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in pages.columns])


def line_report(docs: DataFrame, host: str = "source", max_ratio: float = 0.1, min_pages: int = 2) -> DataFrame:
    """Per document: ``doc_id``, ``n_lines``, ``n_dropped`` and the text that is left."""
    return _judged(docs, host, "text", max_ratio, min_pages).select(
        "doc.doc_id",
        "n_lines",
        (F.col("n_lines") - F.size("left")).alias("n_dropped"),
        F.array_join("left", "\n").alias("text"),
    )
