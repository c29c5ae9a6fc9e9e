"""Thresholds, folds, the backtest and published outputs against plain Python and pandas."""

from __future__ import annotations

import hashlib
import random
import threading

import numpy as np
import pandas as pd
import pytest

from screenlens import session
from screenlens.operators import metrics
from screenlens.plans import prepare, selection, training
from screenlens.schema import FEATURES, KEY
from screenlens.sources.tables import screenings


def test_thresholds_equal_counting_pairs(spark):
    rng = random.Random(5)
    rows = [("a", rng.randint(0, 1), rng.choice([0.0, 1.0, 0.5, 0.5000000001, rng.random()])) for _ in range(300)]
    rows += [("one", 1, 0.25), ("one", 1, 0.75)]
    found = metrics.threshold_table(spark.createDataFrame(rows, "model string, label int, p1 double")).toPandas()
    for model, table in found.groupby("model"):
        scores = [(round(p, 9), label) for m, label, p in rows if m == model]
        pos, neg = ([p for p, label in scores if label == c] for c in (1, 0))
        thresholds = sorted({p for p, _ in scores}, reverse=True)
        table = table.sort_values("position")
        assert table.position.tolist() == list(range(1, len(thresholds) + 1))
        assert table.threshold.tolist() == thresholds
        assert table.tp.tolist() == [sum(p >= t for p in pos) for t in thresholds]
        assert table.fp.tolist() == [sum(p >= t for p in neg) for t in thresholds]
        wins = sum((p > n) + (p == n) / 2 for p in pos for n in neg)
        if neg:
            assert np.allclose(table.auc, wins / (len(pos) * len(neg)), atol=1e-12)
            assert np.allclose(table.false_positive_rate, table.fp / len(neg))
        else:
            assert table.auc.isna().all() and (table.false_positive_rate == 0).all()


def test_folds_are_dealt_in_the_order_of_the_split(spark):
    rows = [(i, i % 3 == 0) for i in range(500)]
    table = spark.createDataFrame(rows, f"{KEY} long, positive boolean").selectExpr(KEY, "cast(positive as int) AS outcome")
    found = {r[KEY]: r.fold for r in selection.with_folds(table, 5).collect()}
    for label in (True, False):
        ids = sorted((i for i, c in rows if c == label), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        assert [found[i] for i in ids] == [k % 5 + 1 for k in range(len(ids))]


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    both = threading.Barrier(2, timeout=60)

    def count(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert session.at_once(spark, count, [3, 5]) == [3, 5]


@pytest.fixture(scope="module")
def registry(spark, small_dir, tmp_path_factory):
    """A registry folder with 150 of the screenings."""
    folder = str(tmp_path_factory.mktemp("registry"))
    screenings(spark, small_dir).orderBy(KEY).limit(150).coalesce(1).write.parquet(f"{folder}/screenings.parquet")
    return folder


def test_cross_validation_scores_every_train_row_once(spark, registry):
    found = selection.cross_validate_select(spark, registry, folds=2).toPandas()
    n_train = prepare.cleaned_split(prepare.deduped_screenings(spark, registry)).where("split = 'train'").count()
    assert (found.groupby("model").n_rows.sum() == n_train).all() and found.model.nunique() == 4
    assert np.allclose(found.mean_f1, found.groupby("model").f1_score.transform("mean"))
    means = found.drop_duplicates("model").set_index("model").mean_f1
    assert set(found[found.is_best].model) == {means.idxmax()}
    out = session.published(spark, session.work_dir(spark, "cross-validation-2-seed42", registry))
    assert spark.read.parquet(f"{out}/test_metrics").count() == 1


def test_backtest_trains_only_on_what_had_arrived(spark, small_dir):
    found = selection.yearly_backtest(spark, small_dir).toPandas().set_index("year")
    rows = prepare.labelled_screenings(spark, small_dir).select("measured_at", "received_at", "outcome").toPandas()
    for year, result in found.iterrows():
        known = rows.received_at < pd.Timestamp(year, 1, 1)
        test = rows[(rows.measured_at.dt.year == year) & ~known]
        assert (result.n_train, result.n_test, result.n_positive) == (known.sum(), len(test), (test.outcome == 1).sum())
    assert len(found) >= 6


def test_evaluation_reloads_the_models_that_were_trained(spark, registry, monkeypatch):
    trained = training.train_compare_select(spark, registry).toPandas().set_index("model")

    def refuse(*args, **kwargs):
        raise AssertionError("a model is fitted again")

    monkeypatch.setattr(training, "fit_pipeline", refuse)
    monkeypatch.setattr(training, "run_prepare", refuse)
    report = training.evaluate_saved_model(spark, registry).toPandas().set_index("row")
    winner = trained[trained.is_best].iloc[0]
    assert set(report.model) == {winner.name}
    assert report.loc["1", "f1"] == winner.f1_score and report.loc["accuracy", "f1"] == winner.accuracy
    kept = training.saved_model_roundtrip(spark, registry).toPandas()
    saved = spark.read.parquet(f"{training.trained_dir(spark, registry)}/predictions").toPandas()
    both = kept.merge(saved, on=["model", KEY], suffixes=("", "_saved"))
    assert len(both) == len(kept) == len(saved)
    assert (both.p1 == both.p1_saved).all() and (both.prediction == both.prediction_saved).all()


def test_a_stopped_job_leaves_the_old_output_readable(spark, registry, monkeypatch):
    before = prepare.prepared_dir(spark, registry)
    rows = prepare.read_prepared(spark, before).select(KEY, *FEATURES).toPandas()

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(prepare, "preparation_report", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        prepare.prepare_training_tables_query(spark, registry)
    assert prepare.prepared_dir(spark, registry) == before
    after = prepare.read_prepared(spark, before).select(KEY, *FEATURES).toPandas()
    pd.testing.assert_frame_equal(rows.sort_values(KEY), after.sort_values(KEY))
