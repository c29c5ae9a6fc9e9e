"""Scoring and evaluating the saved fixed models on the test split of the screenings.

The test rows are the seeded split's test rows with their raw features; each model
prepares them with its own saved preprocessor.  All models are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators import metrics as M
from screenlens.operators.cleaning import stratified_split
from screenlens.operators.saved_models import FIXED_MODELS, load_saved_model, prediction_from_p1, score_raw
from screenlens.plans.prepare import labelled_screenings
from screenlens.schema import KEY, LABEL
from screenlens.sources import json_io
from screenlens.session import work_dir
from screenlens.sources.tables import sites


def split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled deduplicated screenings with raw features and their split."""
    return stratified_split(labelled_screenings(spark, data_dir), seed=seed)


def test_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return split_rows(spark, data_dir, seed).where(F.col("split") == "test")


def _check_models(models: Sequence[str]) -> list[str]:
    models = list(models)
    if not models or len(set(models)) != len(models):
        raise ValueError("models must be a non-empty list without repeats")
    return models


def scored_test_rows(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """(model, screening_id, site_id, label, p0, p1, prediction) for every test row and model."""
    loaded = [load_saved_model(spark, data_dir, m) for m in _check_models(models)]
    rows = test_rows(spark, data_dir).withColumnRenamed(LABEL, "label")
    scored = score_raw(rows, loaded, [KEY, "site_id", "label"])
    return scored.withColumn("prediction", prediction_from_p1(F.col("p1")))


def predict_proba_fixed(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return scored_test_rows(spark, data_dir, models).select("model", KEY, "p0", "p1")


def predict_fixed(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return scored_test_rows(spark, data_dir, models).select("model", KEY, "label", "prediction")


def binary_metrics(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return M.binary_metrics(scored_test_rows(spark, data_dir, models))


def confusion_matrix(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return M.confusion_matrix(scored_test_rows(spark, data_dir, models))


def classification_report(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return M.classification_report(confusion_matrix(spark, data_dir, models))


def report_averages(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    return M.report_averages(classification_report(spark, data_dir, models))


def model_comparison_fixed(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """One metrics row per model in the given order, with model_order and is_best."""
    models = _check_models(models)
    order = spark.createDataFrame([(m, i + 1) for i, m in enumerate(models)], "model string, model_order int")
    metrics = binary_metrics(spark, data_dir, models).join(F.broadcast(order), "model")
    return M.pick_best(metrics).select(
        "model", "model_order", "accuracy", "precision", "recall", "f1_score", "is_best"
    )


def best_model_pick(
    spark: SparkSession, data_dir: str, best_model: str | None = None, models: Sequence[str] = FIXED_MODELS
) -> DataFrame:
    """The model to evaluate: a stored choice wins, else the highest F1 (lower order on ties)."""
    return json_io.pick_from_comparison(model_comparison_fixed(spark, data_dir, models), best_model)


def comparison_json(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """Write the comparison as one JSON object, then read it back in key order."""
    path = f"{work_dir(spark, 'fixed-comparison', data_dir)}/model_comparison.json"
    json_io.write_comparison(model_comparison_fixed(spark, data_dir, models), path)
    return json_io.read_comparison(spark, path).drop("best_model")


def site_model_metrics(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """Per model and site: rows, positives and class-1 metrics over the site's test rows."""
    scored = scored_test_rows(spark, data_dir, models)
    m = M.binary_metrics(scored, ("model", "site_id"))
    pos = scored.groupBy("model", "site_id").agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("label") == 1).cast("long").alias("n_positive")
    )
    codes = sites(spark, data_dir).select("site_id", "site_code")
    out = m.join(pos, ["model", "site_id"]).join(codes, "site_id", "left")
    return out.select(
        "model", "site_id", "site_code", F.col("n_rows").cast("long").alias("n_rows"), "n_positive",
        "accuracy", "precision", "recall", "f1_score",
    )


def roc_thresholds(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """Hits and false alarms of each model at every possible threshold on the test rows, with its AUC."""
    return M.threshold_table(scored_test_rows(spark, data_dir, models))
