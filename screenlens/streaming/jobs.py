"""Structured Streaming jobs: export ingest, request scoring and the site quality profile.

Every job keeps its progress in a checkpoint folder and writes to a sink that a
replayed micro-batch cannot duplicate:

* the ingest writes each micro-batch into its own ``batch_id=N`` partition with
  overwrite, so a batch replayed after a crash replaces what it wrote before;
* request scoring keeps the seen requests in the state store and writes each batch's new
  scores into its own partition;
* the site profile keeps the seen screening ids and the per-site totals in the state
  store and writes each batch's updated totals into its own partition; the current
  table is the latest total of every site.

``run_available`` processes whatever the source holds and stops, so a job can be
stopped between runs and restarted on the same folders at any point.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from screenlens.operators.ingest import OUTPUT_COLUMNS, accepted_rows, header_columns, parse_export_lines, rejected_lines
from screenlens.operators.profile import site_counts, site_quality_long
from screenlens.operators.saved_models import SavedModel, prediction_from_p1
from screenlens.schema import EXPORT_LINES, SCORING_REQUESTS, SCREENINGS

LINE_COLUMNS = ["file_id", "line_no", "line"]


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A parquet table as a stream with a declared schema, optionally a few files per batch.

    A folder streams all its files; a single file streams as the one file of its
    folder that carries its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_dir(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder or "."
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream writer on everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return fs.exists(hpath)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _status(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


# Export ingest ------------------------------------------------------------------------


def ingest_batch(out_dir: str) -> Callable[[DataFrame, int], None]:
    """The per-batch step of the export ingest.

    Header lines are recorded per batch; data lines are parsed as soon as their file's
    header has been seen, and lines still waiting for it are carried to the next batch
    in ``pending``.  Each output goes to the batch's own partition.  The quarantine also lists the
    lines still without a header, in one partition that every batch replaces.
    """

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        header_columns(batch).write.mode("overwrite").parquet(f"{out_dir}/headers/{part}")
        headers = spark.read.parquet(f"{out_dir}/headers").where(F.col("batch_id") <= batch_id).drop("batch_id")
        data = batch.where(F.col("line_no") > 1).select(*LINE_COLUMNS)
        previous = f"{out_dir}/pending/batch_id={batch_id - 1}"
        if batch_id > 0 and _exists(spark, previous):
            data = data.unionByName(spark.read.parquet(previous).select(*LINE_COLUMNS))
        known = headers.select("file_id")
        waiting = data.join(known, "file_id", "left_anti")
        ready = data.join(known, "file_id", "left_semi")
        parsed = parse_export_lines(ready, headers).persist()
        accepted_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/accepted/{part}")
        rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
        parsed.unpersist()
        waiting.write.mode("overwrite").parquet(f"{out_dir}/pending/{part}")
        headless = parse_export_lines(spark.read.parquet(f"{out_dir}/pending/{part}"), headers)
        rejected_lines(headless).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id=-1")

    return step


def ingest_stream(spark: SparkSession, source: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest every export line available under ``source``; returns the accepted table so far."""
    lines = read_stream(spark, source, EXPORT_LINES, files_per_batch)
    writer = lines.select("file_id", "line_no", "line").writeStream.foreachBatch(ingest_batch(out_dir))
    run_available(writer, f"{out_dir}/_checkpoint")
    return read_ingested(spark, out_dir)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted rows written by the ingest stream."""
    return spark.read.parquet(f"{out_dir}/accepted").select("file_id", "line_no", *OUTPUT_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rejected lines written by the ingest stream."""
    return spark.read.parquet(f"{out_dir}/quarantine").select("file_id", "line_no", "line", "reason")


# Request scoring ----------------------------------------------------------------------


def _write_new_scores(model: SavedModel, out_dir: str) -> Callable[[DataFrame, int], None]:
    def step(batch: DataFrame, batch_id: int) -> None:
        p1 = model.p1()
        scored = batch.where("first_batch = last_batch").select("request_id", "row.*").select(
            "request_id",
            "site_id",
            "submitted_at",
            F.lit(model.name).alias("model"),
            (F.lit(1.0) - p1).alias("p0"),
            p1.alias("p1"),
        )
        scored.withColumn("prediction", prediction_from_p1(F.col("p1"))).write.mode("overwrite").parquet(
            f"{out_dir}/scored/batch_id={batch_id}"
        )

    return step


def score_stream(
    spark: SparkSession, source: str, model: SavedModel, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Score each request once, at its first submission; returns the scored table so far.

    The state keeps every request's first submission and the times of the first and last
    micro-batch that held it. A request is new where these are equal; a resubmission in a later
    batch produces nothing however late.
    """
    requests = read_stream(spark, source, SCORING_REQUESTS, files_per_batch)
    rest = [c for c in requests.columns if c != "request_id"]
    seen = (
        requests.withColumn("batch_time", F.current_timestamp())
        .groupBy("request_id")
        .agg(
            F.min_by(F.struct(*rest), F.col("submitted_at")).alias("row"),
            F.min("batch_time").alias("first_batch"),
            F.max("batch_time").alias("last_batch"),
        )
    )
    writer = seen.writeStream.outputMode("update").foreachBatch(_write_new_scores(model, out_dir))
    run_available(writer, f"{out_dir}/_checkpoint")
    return spark.read.parquet(f"{out_dir}/scored").drop("batch_id")


# Site quality profile -----------------------------------------------------------------


def _write_site_totals(out_dir: str) -> Callable[[DataFrame, int], None]:
    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/site_totals/batch_id={batch_id}")

    return step


def profile_stream(
    spark: SparkSession, source: str, site_table: DataFrame, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running per-site quality counts, each screening counted at its first delivery."""
    screenings = read_stream(spark, source, SCREENINGS, files_per_batch)
    totals = site_counts(screenings.dropDuplicates(["screening_id"]))
    writer = totals.writeStream.outputMode("update").foreachBatch(_write_site_totals(out_dir))
    run_available(writer, f"{out_dir}/_checkpoint")
    return read_profile(spark, out_dir, site_table)


def read_profile(spark: SparkSession, out_dir: str, site_table: DataFrame) -> DataFrame:
    """The latest totals of every site, one row per site and feature."""
    updates = spark.read.parquet(f"{out_dir}/site_totals")
    rest = [c for c in updates.columns if c not in ("site_id", "batch_id")]
    latest = updates.groupBy("site_id").agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("_t"))
    per_site = latest.select("site_id", *[F.col(f"_t.{c}").alias(c) for c in rest])
    return site_quality_long(per_site, site_table)
