"""Preparation statistics, fixed-model metrics and tree attributions, checked by brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd

from screenlens.operators.saved_models import load_saved_model
from screenlens.operators.statistics import median_table, ranked_counts, value_counts
from screenlens.plans import explain, fixed_models, prepare, profile
from screenlens.schema import FEATURES, SENTINEL_FEATURES


def _cleaned_train(spark, data_dir) -> pd.DataFrame:
    split = prepare.stratified_split_query(spark, data_dir).toPandas()
    dedup = prepare.dedupe_screenings_query(spark, data_dir).toPandas()
    rows = dedup.merge(split[["screening_id", "split"]], on="screening_id")
    for f in FEATURES:
        rows[f] = rows[f].astype(float)
        if f in SENTINEL_FEATURES:
            rows.loc[rows[f] == 0, f] = np.nan
    return rows[rows.split == "train"]


def test_split_keeps_exact_class_shares(spark, small_dir):
    split = prepare.stratified_split_query(spark, small_dir).toPandas()
    assert split.screening_id.is_unique
    for _, g in split.groupby("outcome"):
        n_test = (g.split == "test").sum()
        assert abs(n_test - 0.2 * len(g)) <= 1


def test_medians_and_scaler_match_numpy(spark, small_dir):
    train = _cleaned_train(spark, small_dir)
    medians = prepare.median_fit_query(spark, small_dir).toPandas().set_index("feature")
    for f in FEATURES:
        assert abs(medians.loc[f, "median"] - np.nanmedian(train[f].to_numpy())) < 1e-9
    scaler = prepare.scaler_fit_query(spark, small_dir).toPandas().set_index("feature")
    for f in FEATURES:
        filled = train[f].fillna(medians.loc[f, "median"]).to_numpy()
        assert abs(scaler.loc[f, "mean"] - filled.mean()) < 1e-9
        assert abs(scaler.loc[f, "scale"] - filled.std()) < 1e-9


def test_metrics_agree_with_predictions(spark, small_dir):
    preds = fixed_models.predict_fixed(spark, small_dir).toPandas()
    metrics = fixed_models.binary_metrics(spark, small_dir).toPandas().set_index("model")
    for model, g in preds.groupby("model"):
        tp = int(((g.label == 1) & (g.prediction == 1)).sum())
        fp = int(((g.label == 0) & (g.prediction == 1)).sum())
        fn = int(((g.label == 1) & (g.prediction == 0)).sum())
        m = metrics.loc[model]
        assert (m.tp, m.fp, m.fn) == (tp, fp, fn)
        assert abs(m.accuracy - (g.label == g.prediction).mean()) < 1e-12


def test_tree_attributions_add_up_to_the_prediction(spark, small_dir):
    values = explain.shap_tree(spark, small_dir, "fixed_forest").where("class = 1").toPandas()
    model = load_saved_model(spark, small_dir, "fixed_forest")
    per_row = values.pivot(index="screening_id", columns="feature", values="feature_value")[model.features]
    p1 = model.predict_numpy(per_row.to_numpy(float))
    totals = values.groupby("screening_id").agg(s=("shap_value", "sum"), b=("base_value", "first"))
    assert np.allclose((totals.s + totals.b).loc[per_row.index].to_numpy(), p1, atol=1e-9)
    unused = set(model.features) - model.used_features()
    assert (values[values.feature.isin(unused)].shap_value.abs() <= 1e-12).all()


def test_arrival_lags_match_pandas(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = prepare.dedupe_screenings_query(spark, folder).toPandas()
        rows["month"] = rows.measured_at.dt.strftime("%Y-%m")
        rows["lag"] = (rows.received_at - rows.measured_at) / pd.Timedelta(days=1)
        expected = rows.groupby(["site_id", "month"]).lag.agg(["size", "median", "max", lambda x: (x > 30).sum()])
        found = profile.arrival_lag_profile_query(spark, folder).toPandas()
        found["month"] = found.month.map(lambda d: d.strftime("%Y-%m"))
        found = found.set_index(["site_id", "month"]).loc[expected.index]
        columns = ["n_rows", "median_lag_days", "max_lag_days", "n_late_30d"]
        assert len(found) == len(expected)
        assert np.allclose(found[columns].to_numpy(float), expected.to_numpy(float), atol=1e-9)


def test_ranks_are_exact_across_ranges(spark):
    """Made-up values with heavy ties and outliers, ranked in ranges against a plain sort."""
    rng = np.random.default_rng(8)
    values = {"a": np.append(rng.normal(size=3000).round(3), [1e9, -1e9]), "b": rng.integers(0, 4, 3002).astype(float)}
    table = spark.createDataFrame(pd.DataFrame(values))
    ranked = ranked_counts(value_counts(table, ["a", "b"]), ranges=8).toPandas()
    for feature, column in values.items():
        found = ranked[ranked.feature == feature].sort_values("value")
        distinct, counts = np.unique(column, return_counts=True)
        assert found.value.tolist() == distinct.tolist()
        assert found.cum.tolist() == counts.cumsum().tolist()
        assert (found.n == len(column)).all()
    medians = {r.feature: r.median for r in median_table(table, ["a", "b"]).collect()}
    assert medians == {f: float(np.median(v)) for f, v in values.items()}
