"""Fitted models, explanations and profiles against numpy and pandas."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from screenlens.operators.dependence import check_trees, partial_dependence
from screenlens.operators.saved_models import load_saved_model
from screenlens.plans import explain, fixed_models, prepare, profile, training
from screenlens.schema import FEATURES, KEY, SENTINEL_FEATURES, scaled


@pytest.fixture(scope="module")
def prepared(spark, small_dir) -> pd.DataFrame:
    return prepare.read_prepared(spark, prepare.prepared_dir(spark, small_dir)).toPandas()


@pytest.fixture(scope="module")
def deduped(spark, small_dir) -> pd.DataFrame:
    return prepare.dedupe_screenings_query(spark, small_dir).toPandas()


def test_train_rows_have_the_smallest_digests_of_their_class(deduped, prepared):
    labelled = deduped[deduped.outcome.notna()]
    in_train = set(prepared[prepared.split == "train"].screening_id)
    for _, group in labelled.groupby("outcome"):
        ordered = sorted(group.screening_id, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        assert set(ordered[: len(in_train & set(ordered))]) == in_train & set(ordered)


def test_prepared_rows_are_standardised(prepared):
    train = prepared[prepared.split == "train"]
    for f in FEATURES:
        expected = (prepared[f] - train[f].mean()) / (train[f].std(ddof=0) or 1.0)
        assert np.allclose(prepared[scaled(f)], expected, atol=1e-9)


def test_logistic_regression_is_at_its_optimum(spark, small_dir, prepared):
    weights = {r.term: r.weight for r in training.logistic_regression(spark, small_dir).collect()}
    train = prepared[prepared.split == "train"]
    x, y = train[[scaled(f) for f in FEATURES]].to_numpy(), train.label.to_numpy(float)
    w = np.array([weights.get(f, weights.get(scaled(f))) for f in FEATURES], float)
    miss = 1 / (1 + np.exp(-(x @ w + weights["intercept"]))) - y
    # loss: half the squared weights plus the summed log loss
    assert np.abs(np.append(w + miss @ x, miss.sum())).max() < 1e-3 * len(y)


def test_decision_tree_has_at_most_32_leaves(spark, small_dir, prepared):
    found = training.decision_tree(spark, small_dir).toPandas()
    assert set(found[KEY]) == set(prepared[prepared.split == "test"][KEY]) and found[KEY].is_unique
    assert found.p1.round(12).nunique() <= 32 and found.p1.between(0, 1).all()
    assert (found.prediction == (found.p1 > 0.5)).all()


def test_waterfalls_run_from_the_base_value_to_the_prediction(spark, small_dir):
    bars = explain.shap_waterfall(spark, small_dir).toPandas().sort_values([KEY, "position"])
    p1 = fixed_models.predict_proba_fixed(spark, small_dir, ["fixed_forest"]).toPandas().set_index(KEY).p1
    base = {r.model: r.base_value for r in explain.shap_base_value(spark, small_dir).collect()}["fixed_forest"]
    first, last = bars.groupby(KEY).first(), bars.groupby(KEY).last()
    assert np.allclose(first.end, p1.loc[first.index], atol=1e-9) and np.allclose(last.start, base, atol=1e-9)
    for _, rows in bars.groupby(KEY):
        assert np.allclose(rows.start.iloc[:-1], rows.end.iloc[1:], atol=1e-12)
        assert (np.diff(rows.shap_value.abs()) <= 1e-12).all()


@pytest.mark.parametrize("name", ["fixed_forest", "fixed_linear"])
def test_dependence_equals_setting_the_feature_by_hand(spark, small_dir, name):
    model = load_saved_model(spark, small_dir, name)
    test = explain.prepared_rows(fixed_models.test_rows(spark, small_dir), model).limit(60).toPandas()
    x = test[model.features].to_numpy(float)
    rows = spark.createDataFrame(test).repartition(3)
    found = {(r.feature, r.value): (r.n_rows, r.mean_p1) for r in partial_dependence(rows, model, block_values=150).collect()}
    expected = {}
    for k, f in enumerate(model.features):
        for value, n in zip(*np.unique(x[:, k], return_counts=True), strict=True):
            changed = x.copy()
            changed[:, k] = value
            expected[f, value] = (n, model.predict_numpy(changed).mean())
    assert found.keys() == expected.keys()
    assert all(found[k][0] == n and abs(found[k][1] - p) < 1e-12 for k, (n, p) in expected.items())
    assert partial_dependence(rows.limit(0), model).count() == 0


def test_dependence_refuses_broken_nodes(spark, small_dir):
    model = load_saved_model(spark, small_dir, "fixed_stump")
    next(n for n in model.trees[0].nodes.values() if n["feature"])["threshold"] = None
    with pytest.raises(ValueError, match="whole test"):
        check_trees(model)


def test_profiles_match_pandas(spark, small_dir, deduped, prepared):
    missing = {(r["column"], r["stage"]): (r.n_missing, r.n_rows) for r in profile.null_counts_query(spark, small_dir).collect()}
    for c in (*FEATURES, "outcome"):
        column = deduped[c].astype(float)
        zeros = int((column == 0).sum()) if c in SENTINEL_FEATURES else 0
        n = int(column.isna().sum())
        assert (missing[c, "raw"], missing[c, "cleaned"]) == ((n, len(deduped)), (n + zeros, len(deduped)))
    shares = {(r.split, r.label): (r.n, r.pct) for r in profile.class_distribution_query(spark, small_dir).collect()}
    sizes = prepared.groupby("split").size()
    for (split, label), n in prepared.groupby(["split", "label"]).size().items():
        assert shares[split, label][0] == n and abs(shares[split, label][1] - 100 * n / sizes[split]) <= 0.005 + 1e-9
    train = prepared[prepared.split == "train"]
    for r in profile.label_correlations_query(spark, small_dir).collect():
        assert r.n == len(train) and abs(r["corr"] - train[r.feature].corr(train.label)) < 1e-9
    head = profile.head_rows_query(spark, small_dir, 4, 2).toPandas()
    assert head[KEY].tolist() == sorted(deduped[KEY])[2:6]
