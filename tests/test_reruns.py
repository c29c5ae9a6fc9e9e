"""Deduplication, seeded forests and saved outputs when the input grows."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenlens.operators import cleaning
from screenlens.operators.cleaning import dedupe_screenings
from screenlens.plans.prepare import prepared_dir, read_prepared
from screenlens.schema import KEY
from screenlens.sources.tables import screenings


def test_first_delivery_is_kept(spark, odd_dir):
    raw = screenings(spark, odd_dir)
    first = {}
    for row in sorted(raw.collect(), key=lambda r: (r.received_at, r.batch_id)):
        first.setdefault(row[KEY], row)
    found = {r[KEY]: r for r in dedupe_screenings(raw).collect()}
    assert {k: repr(r) for k, r in found.items()} == {k: repr(r) for k, r in first.items()}


def test_only_needed_columns_are_scanned(spark, small_dir):
    counted = dedupe_screenings(screenings(spark, small_dir)).agg(F.count_if(F.col("insulin") == 0))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in plan and "glucose" not in plan


def test_prepared_tables_follow_a_growing_input(spark, small_dir, tmp_path):
    raw = screenings(spark, small_dir).where(F.col("outcome").isNotNull())
    target = str(tmp_path / "screenings.parquet")
    raw.where(F.col(KEY) % 2 == 0).write.parquet(target)
    before = prepared_dir(spark, str(tmp_path))
    assert prepared_dir(spark, str(tmp_path)) == before
    raw.where(F.col(KEY) % 2 == 1).write.mode("append").parquet(target)
    after = read_prepared(spark, prepared_dir(spark, str(tmp_path)))
    assert after.count() == raw.select(KEY).distinct().count()


def test_tasks_grow_with_the_deliveries(spark, small_dir, monkeypatch):
    raw = screenings(spark, small_dir)
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    first = dedupe_screenings(raw)
    assert first.rdd.getNumPartitions() == -(-raw.count() // 100)
    assert first.count() == raw.select(KEY).distinct().count()


def test_few_tasks_are_not_merged(spark, small_dir, monkeypatch):
    # as many as the session runs at once, though it deals shuffled rows to more partitions
    raw = screenings(spark, small_dir)
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", raw.count() // 4 + 1)
    first = dedupe_screenings(raw)
    assert first.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert first.count() == raw.select(KEY).distinct().count()


def test_split_is_decided_where_rows_lie(spark):
    rows = spark.range(1000).selectExpr(f"id AS {KEY}", "int(id % 3 = 0) AS outcome")
    split = cleaning.stratified_split(rows)
    assert {tuple(r) for r in split.groupBy("split", "outcome").count().collect()} == {
        ("train", 0, 533), ("train", 1, 267), ("test", 0, 133), ("test", 1, 67)
    }
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Exchange", "Union", "Join"))
