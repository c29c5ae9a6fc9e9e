"""Streaming jobs: fed in pieces, stopped and restarted, they end equal to the batch jobs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from screenlens.operators.saved_models import load_saved_model
from screenlens.plans import ingest, profile, scoring
from screenlens.schema import EXPORT_LINES, SCORING_REQUESTS, SCREENINGS
from screenlens.sources.tables import sites
from screenlens.streaming import jobs


def write_pieces(spark, frame: pd.DataFrame, schema, folder: str, n_pieces: int, first: int = 0) -> None:
    """Write consecutive row ranges of ``frame`` as numbered parquet files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = spark.createDataFrame([], schema).toArrow().schema
    bounds = np.linspace(0, len(frame), n_pieces + 1).astype(int)
    for i in range(n_pieces):
        piece = frame.iloc[bounds[i] : bounds[i + 1]]
        table = pa.Table.from_pandas(piece.reset_index(drop=True), schema=arrow_schema, preserve_index=False)
        path = f"{folder}/part-{first + i:04d}.parquet"
        pq.write_table(table, path)
        stamp = 1_700_000_000 + first + i
        os.utime(path, (stamp, stamp))


def forget_last_commit(out: str) -> None:
    """Leave the checkpoint as if the job stopped after writing a batch but before committing it."""
    folder = f"{out}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(folder) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{folder}/{name}"):
            os.remove(f"{folder}/{name}")


def same_rows(a, b) -> bool:
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def test_ingest_stream_with_late_headers_and_restart(spark, small_dir, tmp_path):
    lines = pd.read_parquet(f"{small_dir}/export_lines.parquet")
    # Lines arrive in a seeded random order, so data lines often come before their header.
    shuffled = lines.sample(frac=1.0, random_state=7)
    half = len(shuffled) // 2
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_pieces(spark, shuffled.iloc[:half], EXPORT_LINES, source, 4)
    jobs.ingest_stream(spark, source, out, files_per_batch=1)
    write_pieces(spark, shuffled.iloc[half:], EXPORT_LINES, source, 4, first=4)
    streamed = jobs.ingest_stream(spark, source, out, files_per_batch=1)
    batch = ingest.ingest_export_files(spark, small_dir)
    assert same_rows(streamed, batch)
    assert same_rows(jobs.read_ingest_quarantine(spark, out), ingest.ingest_quarantine(spark, small_dir))


def test_ingest_stream_replays_an_uncommitted_batch(spark, small_dir, tmp_path):
    lines = pd.read_parquet(f"{small_dir}/export_lines.parquet").sample(frac=1.0, random_state=3)
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_pieces(spark, lines, EXPORT_LINES, source, 3)
    jobs.ingest_stream(spark, source, out, files_per_batch=1)
    forget_last_commit(out)
    streamed = jobs.ingest_stream(spark, source, out, files_per_batch=1)
    assert same_rows(streamed, ingest.ingest_export_files(spark, small_dir))


def test_score_stream_scores_each_request_once(spark, small_dir, tmp_path):
    requests = pd.read_parquet(f"{small_dir}/scoring_requests.parquet").sort_values("submitted_at", kind="stable")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    model = load_saved_model(spark, small_dir, "fixed_forest")
    third = len(requests) // 3
    write_pieces(spark, requests.iloc[:third], SCORING_REQUESTS, source, 2)
    jobs.score_stream(spark, source, model, out, files_per_batch=1)
    write_pieces(spark, requests.iloc[third:], SCORING_REQUESTS, source, 3, first=2)
    streamed = jobs.score_stream(spark, source, model, out, files_per_batch=1).select(*scoring.SCORED_COLUMNS)
    batch = scoring.score_requests_saved(spark, small_dir)
    assert streamed.count() == streamed.select("request_id").distinct().count()
    assert same_rows(streamed, batch)
    forget_last_commit(out)
    replayed = jobs.score_stream(spark, source, model, out, files_per_batch=1).select(*scoring.SCORED_COLUMNS)
    assert same_rows(replayed, batch)


def test_profile_stream_counts_each_screening_once(spark, small_dir, tmp_path):
    rows = pd.read_parquet(f"{small_dir}/screenings.parquet").sort_values("received_at", kind="stable")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    half = len(rows) // 2
    write_pieces(spark, rows.iloc[:half], SCREENINGS, source, 2)
    jobs.profile_stream(spark, source, sites(spark, small_dir), out, files_per_batch=1)
    write_pieces(spark, rows.iloc[half:], SCREENINGS, source, 2, first=2)
    streamed = jobs.profile_stream(spark, source, sites(spark, small_dir), out, files_per_batch=1)
    assert same_rows(streamed, profile.site_data_quality_query(spark, small_dir))


@pytest.mark.parametrize("n_pieces", [1])
def test_ingest_stream_on_odd_tables(spark, odd_dir, tmp_path, n_pieces):
    lines = pd.read_parquet(f"{odd_dir}/export_lines.parquet")
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    write_pieces(spark, lines, EXPORT_LINES, source, n_pieces)
    streamed = jobs.ingest_stream(spark, source, out)
    assert same_rows(streamed, ingest.ingest_export_files(spark, odd_dir))


def test_ingest_stream_quarantines_a_file_without_header(spark, small_dir, tmp_path):
    lines = pd.read_parquet(f"{small_dir}/export_lines.parquet")
    headless = lines[(lines.file_id != lines.file_id.min()) | (lines.line_no > 1)]
    folder, out = str(tmp_path / "registry"), str(tmp_path / "out")
    write_pieces(spark, headless, EXPORT_LINES, f"{folder}/export_lines.parquet", 2)
    streamed = jobs.ingest_stream(spark, f"{folder}/export_lines.parquet", out, files_per_batch=1)
    assert same_rows(streamed, ingest.ingest_export_files(spark, folder))
    rejected = ingest.ingest_quarantine(spark, folder)
    assert rejected.where("reason = 'no header'").count() > 0
    assert same_rows(jobs.read_ingest_quarantine(spark, out), rejected)
