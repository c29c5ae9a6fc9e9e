"""The calibration curve against a direct fit, on scores made up here and on the small tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import IsotonicRegressionModel

from screenlens.operators.calibration import fit_curve
from screenlens.plans.calibration import calibrate_requests
from screenlens.session import published, work_dir


def _pooled(p: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct scores and their fitted rates: the largest, over starts, of the smallest mean up to any end."""
    x, at = np.unique(p, return_inverse=True)
    n, total = np.bincount(at), np.bincount(at, label)
    mean = [[total[a : b + 1].sum() / n[a : b + 1].sum() if a <= b else np.nan for b in range(len(x))] for a in range(len(x))]
    return x, np.array([max(min(mean[a][k:]) for a in range(k + 1)) for k in range(len(x))])


def test_curve_equals_a_direct_fit(spark):
    rng = np.random.default_rng(4)
    p = rng.integers(0, 60, 400) / 64
    label = (rng.random(400) < p**2).astype(int)
    rows = spark.createDataFrame(list(zip(p.tolist(), label.tolist(), strict=True)), "p double, label int").repartition(5)
    x, fitted = _pooled(p, label)
    asked = np.linspace(-0.1, 1.1, 97)
    found = fit_curve(rows).transform(spark.createDataFrame([(float(v),) for v in asked], "p double")).toPandas()
    assert np.allclose(found.calibrated_p1, np.interp(found.p, x, fitted), atol=1e-9)


def test_requests_get_the_published_curve(spark, small_dir):
    found = calibrate_requests(spark, small_dir).toPandas().sort_values("p1")
    assert found.request_id.is_unique and found.calibrated_p1.between(0, 1).all()
    assert (np.diff(found.calibrated_p1) >= -1e-12).all()
    out = published(spark, work_dir(spark, "calibration-fixed_linear", small_dir))
    curve = IsotonicRegressionModel.load(f"{out}/curve")
    again = np.interp(found.p1.round(9), curve.boundaries.toArray(), curve.predictions.toArray())
    assert np.allclose(found.calibrated_p1, again, atol=1e-9)
    errors = spark.read.parquet(f"{out}/errors").first()
    assert errors.n_rows > 0 and 0 < errors.calibrated < 0.25
