"""Batch ingest of raw CSV export files into a typed screenings table.

One pass over ``export_lines``: header lines are joined back to their file's data
lines (a shuffle on ``file_id`` that AQE turns into a broadcast when the headers are
small, which they are: one line per file), every line is parsed by column
expressions, and the parse is cut once to a parquet table so the accepted rows, the
quarantine and the per-file counts are all read from it instead of re-parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators.ingest import (
    OUTPUT_COLUMNS,
    accepted_rows,
    file_counts,
    folder_lines,
    number_lines,
    parse_export_lines,
    rejected_lines,
    relative_path,
)
from screenlens.session import new_version, publish, published, work_dir
from screenlens.sources.tables import read_table

INGEST_COLUMNS = ["file_id", "line_no", *OUTPUT_COLUMNS]


def ingest_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Where the batch ingest of ``data_dir`` keeps its parse, table, quarantine and counts."""
    base = work_dir(spark, "ingest", data_dir)
    return {name: f"{base}/{name}" for name in ("parsed", "accepted", "quarantine", "file_counts")}


def run_ingest(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Parse every export line once and write the accepted table, quarantine and counts."""
    paths = ingest_paths(spark, data_dir)
    lines = read_table(spark, data_dir, "export_lines")
    parse_export_lines(lines).write.mode("overwrite").parquet(paths["parsed"])
    parsed = spark.read.parquet(paths["parsed"])
    accepted_rows(parsed).write.mode("overwrite").parquet(paths["accepted"])
    rejected_lines(parsed).write.mode("overwrite").parquet(paths["quarantine"])
    file_counts(parsed).write.mode("overwrite").parquet(paths["file_counts"])
    return paths


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed screening rows of every accepted export line, keyed by (file_id, line_no)."""
    paths = run_ingest(spark, data_dir)
    return spark.read.parquet(paths["accepted"]).select(*INGEST_COLUMNS)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected lines of the last batch ingest with their reason."""
    return spark.read.parquet(ingest_paths(spark, data_dir)["quarantine"])


def ingest_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected line counts per file of the last batch ingest."""
    return spark.read.parquet(ingest_paths(spark, data_dir)["file_counts"]).orderBy(F.col("file_id"))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines and return the rejected ones with the first rule each broke."""
    run_ingest(spark, data_dir)
    return ingest_quarantine(spark, data_dir)


def export_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines and return the accepted and rejected count of every file."""
    run_ingest(spark, data_dir)
    return ingest_file_counts(spark, data_dir)


def ingest_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed screening rows of every ``.csv`` file below ``folder``, each with its file and line.

    The rules are those of :func:`ingest_export_files`. Accepted rows, rejected lines with their reason
    and the counts per file are written as tables of one version, published when all are complete; see
    :func:`csv_folder_tables`. Files whose name begins with a dot or an underscore are left out.
    """
    out = new_version(work_dir(spark, "ingest-folder", folder))
    folder_lines(spark, folder).write.parquet(f"{out}/lines")
    parse_export_lines(number_lines(spark.read.parquet(f"{out}/lines"))).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed").withColumn("file_id", relative_path(F.col("file_id"), folder))
    for name, rows in (("accepted", accepted_rows), ("quarantine", rejected_lines), ("file_counts", file_counts)):
        rows(parsed).withColumnRenamed("file_id", "file_path").write.parquet(f"{out}/{name}")
    publish(spark, out)
    return csv_folder_tables(spark, folder)["accepted"]


def csv_folder_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables that the last complete ingest of ``folder`` wrote: accepted, quarantine and file_counts."""
    out = published(spark, work_dir(spark, "ingest-folder", folder))
    if out is None:
        raise ValueError(f"{folder} has not been ingested")
    return {name: spark.read.parquet(f"{out}/{name}") for name in ("accepted", "quarantine", "file_counts")}
