"""The streaming jobs over a registry folder: each table is read as a stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenlens.operators.saved_models import load_saved_model
from screenlens.plans.scoring import SCORED_COLUMNS
from screenlens.session import work_dir
from screenlens.sources.tables import sites
from screenlens.streaming import jobs


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def export_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export lines into the accepted table and quarantine; returns the accepted rows."""
    out = work_dir(spark, "ingest-stream", data_dir)
    return jobs.ingest_stream(spark, _table(data_dir, "export_lines"), out)


def score_requests_stream(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Stream the scoring requests through the saved model, once per request_id."""
    m = load_saved_model(spark, data_dir, model)
    out = f"{work_dir(spark, 'score-stream', data_dir)}/{model}"
    return jobs.score_stream(spark, _table(data_dir, "scoring_requests"), m, out).select(*SCORED_COLUMNS)


def screening_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the screenings into running per-site quality counts."""
    out = work_dir(spark, "profile-stream", data_dir)
    return jobs.profile_stream(spark, _table(data_dir, "screenings"), sites(spark, data_dir), out)
