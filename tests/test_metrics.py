"""Classification metrics from known confusion matrices, with zero denominators and ties."""

from __future__ import annotations

import pytest

from screenlens.operators import metrics

# true negatives, false positives, false negatives, true positives
MATRICES = {
    "logistic_regression": (82, 18, 27, 27),
    "decision_tree": (78, 22, 15, 39),
    "random_forest": (84, 16, 26, 28),
    "knn": (82, 18, 24, 30),
}
# accuracy, precision, recall, F1
RATES = {
    "logistic_regression": (0.7078, 0.6000, 0.5000, 0.5455),
    "decision_tree": (0.7597, 0.6393, 0.7222, 0.6783),
    "random_forest": (0.7273, 0.6364, 0.5185, 0.5714),
    "knn": (0.7273, 0.6250, 0.5556, 0.5882),
}


def _predictions(spark, matrices):
    cells = [(0, 0), (0, 1), (1, 0), (1, 1)]
    rows = [(m, *c) for m, counts in matrices.items() for c, n in zip(cells, counts, strict=True) for _ in range(n)]
    return spark.createDataFrame(rows, "model string, label int, prediction int")


def test_rates_and_reports_of_known_matrices(spark):
    predictions = _predictions(spark, MATRICES)
    found = metrics.binary_metrics(predictions).toPandas().set_index("model")
    for model, expected in RATES.items():
        assert tuple(found.loc[model, ["accuracy", "precision", "recall", "f1_score"]]) == pytest.approx(expected, abs=5e-5)
    matrix = metrics.confusion_matrix(predictions)
    counts = matrix.orderBy("model", "label", "prediction").toPandas().groupby("model").n.apply(tuple)
    assert counts.to_dict() == MATRICES
    report = metrics.full_report(matrix).toPandas().set_index(["model", "row"])
    tree = report.loc["decision_tree"]
    assert tree.loc["0"].tolist() == pytest.approx([78 / 93, 0.78, 156 / 193, 100])
    assert tree.loc["1"].tolist() == pytest.approx([39 / 61, 39 / 54, 78 / 115, 54])
    assert tree.loc["accuracy", "f1"] == pytest.approx(117 / 154)
    assert tree.loc["macro avg", "recall"] == pytest.approx((0.78 + 39 / 54) / 2)
    assert tree.loc["weighted avg", "precision"] == pytest.approx((78 / 93 * 100 + 39 / 61 * 54) / 154)


def test_zero_denominators_and_ties(spark):
    never = {"never": (5, 0, 3, 0), "same": (1, 1, 1, 1), "again": (1, 1, 1, 1)}
    found = metrics.binary_metrics(_predictions(spark, never))
    row = found.where("model = 'never'").first()
    assert (row.precision, row.recall, row.f1_score) == (0.0, 0.0, 0.0)
    order = spark.createDataFrame([("never", 1), ("again", 2), ("same", 3)], "model string, model_order int")
    best = metrics.pick_best(found.join(order, "model")).where("is_best").collect()
    assert [r.model for r in best] == ["again"]
