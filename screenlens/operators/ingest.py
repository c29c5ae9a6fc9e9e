"""Parsing of raw CSV export lines into typed screening rows.

Each file carries its own header on line 1, so every data line is read against the
header of its file: a join on ``file_id`` between header lines and data lines, then
column expressions only.  Nothing leaves the JVM and no file is ever gathered into
one task, so a site that delivers a third of all files spreads over many tasks.

The rules:

* header: drop a leading byte-order mark and a trailing carriage return, split on
  commas, trim, and match the known names ignoring case, in any order;
* data line: drop a trailing carriage return; a blank line is skipped;
* fields split on every comma and are trimmed; empty, NA, NaN and null (any case)
  mean missing;
* a line is rejected when its field count differs from its header's, when a present
  value does not parse as its column's type, or when a present outcome is not 0 or 1.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenlens.schema import DOUBLE_FEATURES, EXPORT_HEADER, FEATURES, LABEL

OUTPUT_COLUMNS = [*FEATURES, LABEL]
MISSING_TOKENS = ["", "na", "nan", "null"]
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Lower-cased header name -> output column.
HEADER_NAMES = {name.lower(): column for name, column in EXPORT_HEADER.items()}


def _strip(text: Column) -> Column:
    """Without white space of any kind at the ends."""
    return F.btrim(text, F.lit(" \t\n\u000b\f\r"))


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_columns(lines: DataFrame) -> DataFrame:
    """(file_id, header_cols, header_ok): each file's header as output column names.

    ``header_cols`` holds the output column of each header field in file order, null
    for an unknown name; ``header_ok`` is true when every known column is named once
    and nothing else is.
    """
    text = F.regexp_replace(_strip_cr(F.col("line")), "^﻿", "")
    names = F.transform(F.split(text, ","), lambda x: F.lower(_strip(x)))
    lookup = F.create_map(*[e for k, v in HEADER_NAMES.items() for e in (F.lit(k), F.lit(v))])
    cols = F.transform(names, lambda x: lookup[x])
    expected = F.array_sort(F.array(*[F.lit(c) for c in OUTPUT_COLUMNS]))
    ok = F.coalesce(F.array_sort(cols) == expected, F.lit(False)) & (F.size(cols) == len(OUTPUT_COLUMNS))
    return lines.where(F.col("line_no") == 1).select("file_id", cols.alias("header_cols"), ok.alias("header_ok"))


def _field(fields: Column, header: Column, column: str) -> Column:
    """The trimmed field of ``column`` in a data line, null when the token means missing."""
    pos = F.array_position(header, F.lit(column)).cast("int")
    raw = F.when(pos > 0, F.try_element_at(fields, F.greatest(pos, F.lit(1))))
    return F.when(~F.lower(raw).isin(MISSING_TOKENS), raw)


def _typed(token: Column, column: str) -> tuple[Column, Column]:
    """(value, is_bad) of one present token under its column's type."""
    if column in DOUBLE_FEATURES:
        ok = token.rlike(DOUBLE_PATTERN)
        value = F.when(ok, token).try_cast("double")
        return value, token.isNotNull() & (~ok | value.isNull())
    ok = token.rlike(INTEGER_PATTERN)
    value = F.when(ok, token).try_cast("bigint")
    bad = token.isNotNull() & (~ok | value.isNull())
    if column == LABEL:
        bad = bad | (value.isNotNull() & ~value.isin(0, 1))
        value = value.cast("int")
    return value, bad


def parse_export_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Every non-blank data line with its parsed values and a rejection reason.

    Columns: file_id, line_no, line, the output columns, and ``reason`` (null for an
    accepted line).  ``headers`` defaults to the header lines of ``lines`` themselves;
    a stream passes the headers it has seen so far.
    """
    if headers is None:
        headers = header_columns(lines)
    data = lines.where(F.col("line_no") > 1).withColumn("_text", _strip_cr(F.col("line")))
    data = data.where(_strip(F.col("_text")) != "")
    joined = data.join(headers, "file_id", "left")
    fields = F.transform(F.split(F.col("_text"), ",", -1), _strip)
    joined = joined.withColumn("_fields", fields)
    # Tokens first, types second: two projections keep each generated method small.
    tokens = joined.select(
        "file_id",
        "line_no",
        "line",
        "header_cols",
        "header_ok",
        F.size("_fields").alias("_n_fields"),
        *[_field(F.col("_fields"), F.col("header_cols"), c).alias(f"_t_{c}") for c in OUTPUT_COLUMNS],
    )
    values, bads = [], []
    for c in OUTPUT_COLUMNS:
        value, bad = _typed(F.col(f"_t_{c}"), c)
        values.append(value.alias(c))
        bads.append(F.when(bad, F.lit(f"bad value: {c}")))
    reason = F.when(F.col("header_cols").isNull(), F.lit("no header")).when(
        ~F.col("header_ok"), F.lit("bad header")
    ).when(F.col("_n_fields") != F.size("header_cols"), F.lit("field count")).otherwise(F.coalesce(*bads))
    return tokens.select("file_id", "line_no", "line", *values, reason.alias("reason"))


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed rows keyed by (file_id, line_no)."""
    return parsed.where(F.col("reason").isNull()).select("file_id", "line_no", *OUTPUT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their text and the first rule they broke."""
    return parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")


def file_counts(parsed: DataFrame) -> DataFrame:
    """(file_id, accepted, rejected) per file."""
    return parsed.groupBy("file_id").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


# Folders of files ---------------------------------------------------------------------


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every ``.csv`` file in a folder and its subfolders, as Spark splits the files.

    ``file`` is the file's path, ``start`` where the split that holds the line begins, and ``at`` grows
    along the lines of a split without gaps. Only a newline ends a line. A missing folder is an error.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.option("lineSep", "\n").text(folder).select(
        path.alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """(file_id, line_no, line) with lines counted from 1 in each file, however it was split.

    ``lines`` is what :func:`folder_lines` returned, written and read again so that ``at`` is fixed. The
    lines of each split are counted; a line's number is its place in its split after those before it.
    """
    splits = lines.groupBy("file", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1
    offsets = splits.select("file", "start", before.alias("before"))
    return lines.join(offsets, ["file", "start"]).select(
        F.col("file").alias("file_id"), (F.col("at") + F.col("before")).cast("int").alias("line_no"), "line"
    )


def relative_path(path: Column, folder: str) -> Column:
    """The part of a file's path below ``folder``, however each of them names the storage."""
    inner = re.sub(r"^file:/+", "/", folder).rstrip("/") + "/"
    return F.substr(path, F.locate(inner, path) + len(inner))
