"""Training, selection, evaluation and Shapley explanation of the trained classifiers.

The jobs talk through storage, as separate runs would: preparation writes the
processed table, training reads it, fits four models, saves each under its name with
its test predictions and writes the comparison document; evaluation and explanation
reload the saved winner and never refit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators import metrics as M
from screenlens.operators import shapley as S
from screenlens.operators.knn import knn_neighbours
from screenlens.operators.models import (
    MODEL_ORDER,
    as_saved_model,
    fit_pipeline,
    linear_terms,
    load_fitted,
    save_fitted,
    score_pipeline,
    view_inputs,
)
from screenlens.operators.saved_models import SavedModel
from screenlens.plans.prepare import deduped_screenings, prepared_dir, read_prepared, run_prepare
from screenlens.schema import FEATURES, KEY, scaled
from screenlens.session import at_once, input_mark, new_version, publish, published, work_dir
from screenlens.sources import json_io
from screenlens.sources.tables import table_address

REPORT_ROWS = ["0", "1", "accuracy", "macro avg", "weighted avg"]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prepared(spark, prepared_dir(spark, data_dir), "train")


def _test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_prepared(spark, prepared_dir(spark, data_dir), "test")


def _knn_view(df: DataFrame) -> DataFrame:
    return df.select(KEY, *[F.col(scaled(f)) for f in FEATURES], "label")


def knn_scores(test: DataFrame, train: DataFrame) -> DataFrame:
    """(screening_id, neighbour_ids, p1, prediction) of the 7-NN vote on scaled features."""
    return knn_neighbours(test, train, KEY, [scaled(f) for f in FEATURES], "label", k=7)


# Saving and reloading ----------------------------------------------------------------


def save_model(spark: SparkSession, name: str, fitted, train: DataFrame, path: str) -> None:
    """Save one model under ``path``, replacing an older save.

    MLlib models use their own writer; a forest keeps its nodes and kNN its train rows as Parquet.
    """
    if name == "knn":
        _knn_view(train).write.mode("overwrite").parquet(f"{path}/train_rows")
    else:
        save_fitted(spark, fitted, path)


def score_saved(spark: SparkSession, name: str, path: str, rows: DataFrame) -> DataFrame:
    """(screening_id, p1, prediction) of a reloaded model on prepared rows; no refitting."""
    if name == "knn":
        train = spark.read.parquet(f"{path}/train_rows")
        return knn_scores(_knn_view(rows), train).select(KEY, "p1", "prediction")
    return score_pipeline(load_fitted(spark, name, path), rows, [KEY])


def fit_and_score(name: str, train: DataFrame, test: DataFrame, seed: int = 42) -> tuple:
    """The fitted pipeline (None for kNN, whose model is its train rows) and its scores of ``test``."""
    if name == "knn":
        return None, knn_scores(_knn_view(test), _knn_view(train)).select(KEY, "p1", "prediction")
    fitted = fit_pipeline(train, name, seed=seed)
    return fitted, score_pipeline(fitted, test, [KEY])


def run_training(spark: SparkSession, prep_dir: str, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit the four models, save them and their test predictions, write the comparison.

    Returns the comparison (model, model_order, metrics, is_best) as written.
    """
    train = read_prepared(spark, prep_dir, "train")
    test = read_prepared(spark, prep_dir, "test")

    def fit(name: str) -> None:
        fitted, preds = fit_and_score(name, train, test, seed)
        save_model(spark, name, fitted, train, f"{out_dir}/models/{name}")
        labelled = preds.join(test.select(KEY, "label"), KEY)
        labelled.write.mode("overwrite").parquet(f"{out_dir}/predictions/model={name}")

    at_once(spark, fit, MODEL_ORDER)
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    order = spark.createDataFrame([(m, i + 1) for i, m in enumerate(MODEL_ORDER)], "model string, model_order int")
    metrics = M.binary_metrics(predictions).join(F.broadcast(order), "model")
    comparison = M.pick_best(metrics).select(
        "model", "model_order", "accuracy", "precision", "recall", "f1_score", "is_best"
    )
    comparison.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/comparison")
    saved = spark.read.parquet(f"{out_dir}/comparison")
    json_io.write_comparison(saved, f"{out_dir}/model_comparison.json")
    return saved.orderBy("model_order")


def _trained_base(spark: SparkSession, data_dir: str, seed: int) -> str:
    mark = input_mark(spark, table_address(data_dir, "screenings"))
    return work_dir(spark, f"trained-seed{seed}-{mark}", data_dir)


def train_and_publish(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Run the training job into a new version and publish it; returns its folder."""
    out = new_version(_trained_base(spark, data_dir, seed))
    run_training(spark, prepared_dir(spark, data_dir, seed), out, seed)
    publish(spark, out)
    return out


def trained_dir(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """The folder of the models trained last for ``data_dir``; trains them when absent."""
    return published(spark, _trained_base(spark, data_dir, seed)) or train_and_publish(spark, data_dir, seed)


def resolve_winner(spark: SparkSession, out_dir: str) -> str:
    """The model named by the stored comparison: a stored best_model wins, else top F1."""
    comparison = json_io.read_comparison(spark, f"{out_dir}/model_comparison.json")
    stored = [r["best_model"] for r in comparison.select("best_model").limit(1).collect() if r["best_model"]]
    pick = json_io.pick_from_comparison(comparison.drop("best_model"), stored[0] if stored else None)
    return pick.first()["best_model"]


# Queries ------------------------------------------------------------------------------


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, weight): intercept and one weight per feature of the C = 1 L2 fit."""
    fitted = fit_pipeline(_train(spark, data_dir), "logistic_regression")
    return spark.createDataFrame(linear_terms(fitted), "term string, weight double")


def _fit_and_score(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    fitted = fit_pipeline(_train(spark, data_dir), name)
    save_fitted(spark, fitted, f"{work_dir(spark, 'single-models', data_dir)}/{name}")
    return score_pipeline(fitted, _test(spark, data_dir), [KEY])


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """(screening_id, p1, prediction) of a depth-5 Gini tree on every test row."""
    return _fit_and_score(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """(screening_id, p1, prediction) of the 200-tree forest on every test row."""
    return _fit_and_score(spark, data_dir, "random_forest")


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """(screening_id, neighbour_ids, p1, prediction) by the 7 nearest train rows."""
    return knn_scores(_knn_view(_test(spark, data_dir)), _knn_view(_train(spark, data_dir)))


def train_compare_select(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The training job: fit, save, compare; one metrics row per model with is_best."""
    out = train_and_publish(spark, data_dir, seed)
    return spark.read.parquet(f"{out}/comparison").orderBy("model_order")


def _ordered_report(report: DataFrame) -> DataFrame:
    pos = F.array_position(F.array(*[F.lit(r) for r in REPORT_ROWS]), F.col("row"))
    return report.orderBy(pos)


def evaluation_document(report: DataFrame, model: str) -> DataFrame:
    """One row {best_model, metrics{accuracy, precision, recall, f1_score}, classification_report}."""
    r = report.collect()
    by_row = {x["row"]: x for x in r}
    spark = report.sparkSession
    c1 = by_row.get("1")
    acc = by_row["accuracy"]["f1"]
    metrics = {
        "accuracy": acc,
        "precision": c1["precision"] if c1 else 0.0,
        "recall": c1["recall"] if c1 else 0.0,
        "f1_score": c1["f1"] if c1 else 0.0,
    }
    entries = {
        x["row"]: {"precision": x["precision"], "recall": x["recall"], "f1-score": x["f1"], "support": x["support"]}
        for x in r
        if x["row"] != "accuracy"
    }
    import json

    doc = {"best_model": model, "metrics": metrics, "classification_report": {**entries, "accuracy": acc}}
    return spark.createDataFrame([(json.dumps(doc),)], "value string")


def evaluate_saved_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Reload the saved winner, score the test split and report it class by class."""
    out = trained_dir(spark, data_dir, seed)
    model = resolve_winner(spark, out)
    test = read_prepared(spark, prepared_dir(spark, data_dir, seed), "test")
    scored = score_saved(spark, model, f"{out}/models/{model}", test)
    pred = scored.join(test.select(KEY, "label"), KEY).withColumn("model", F.lit(model))
    eval_dir = f"{out}/evaluation"
    cm = M.confusion_matrix(pred)
    cm.coalesce(1).write.mode("overwrite").parquet(f"{eval_dir}/confusion_matrix")
    cm = spark.read.parquet(f"{eval_dir}/confusion_matrix")
    report = M.full_report(cm).select("model", "row", "precision", "recall", "f1", "support")
    report.coalesce(1).write.mode("overwrite").parquet(f"{eval_dir}/report")
    report = spark.read.parquet(f"{eval_dir}/report")
    evaluation_document(report, model).coalesce(1).write.mode("overwrite").text(f"{eval_dir}/best_model_evaluation.json")
    return _ordered_report(report)


def flagship_tree_report(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """From the raw screenings: prepare, fit a depth-5 tree, report it on the test split."""
    out = work_dir(spark, f"flagship-seed{seed}", data_dir)
    prepared = run_prepare(deduped_screenings(spark, data_dir), out, seed)
    train = prepared.where(F.col("split") == "train")
    test = prepared.where(F.col("split") == "test")
    fitted = fit_pipeline(train, "decision_tree", seed=seed)
    pred = score_pipeline(fitted, test, [KEY, "label"]).withColumn("model", F.lit("decision_tree"))
    report = M.full_report(M.confusion_matrix(pred)).select("row", "precision", "recall", "f1", "support")
    return _ordered_report(report)


def saved_model_roundtrip(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every saved model reloaded and scored on the test split: (model, id, prediction, p1)."""
    out = trained_dir(spark, data_dir, seed)
    test = read_prepared(spark, prepared_dir(spark, data_dir, seed), "test")
    parts = [
        score_saved(spark, m, f"{out}/models/{m}", test).select(
            F.lit(m).alias("model"), KEY, "prediction", "p1"
        )
        for m in MODEL_ORDER
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# Shapley values of the winner ---------------------------------------------------------


def _winner_as_model(spark: SparkSession, out: str, name: str) -> SavedModel | None:
    if name == "knn":
        return None
    path = f"{out}/models/{name}"
    return as_saved_model(spark, name, load_fitted(spark, name, path), path)


def _background(train: DataFrame, cols: list[str]) -> np.ndarray:
    rows = S.background_rows(train, KEY).select(*cols).collect()
    return np.array([[float(r[c]) for c in cols] for r in rows]).reshape(len(rows), len(cols))


def winner_attributions(
    spark: SparkSession, out: str, name: str, train: DataFrame, test: DataFrame
) -> tuple[DataFrame, float, bool]:
    """(class-1 attributions of every test row, base value, is_log_odds) of the saved model ``name``.

    A kNN model has no formula, so its mixed rows are put to the vote by the blocked search.
    """
    cols = view_inputs(name)
    bg = _background(train, cols)
    model = _winner_as_model(spark, out, name)
    if model is None:
        rows = spark.read.parquet(f"{out}/models/knn/train_rows")
        base = knn_neighbours(S.background_rows(train, KEY), rows, KEY, cols).agg(F.avg("p1")).first()[0]

        def vote(points: DataFrame, point: str) -> DataFrame:
            return knn_neighbours(points, rows, KEY, cols, point=[point])

        return S.explain_by_points(test, KEY, cols, bg, vote), base, False
    explainer = S.linear_explainer(model, bg) if model.kind == "linear" else S.tree_explainer(model, bg)
    return S.explain_rows(test, KEY, cols, explainer), explainer.base_value, model.kind == "linear"


def explain_winner_shap(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Shapley values of the saved winner for every test row, both classes.

    Writes the attribution table, the class-1 feature ranking and the waterfalls.
    """
    out = trained_dir(spark, data_dir, seed)
    name = resolve_winner(spark, out)
    prep = prepared_dir(spark, data_dir, seed)
    train, test = read_prepared(spark, prep, "train"), read_prepared(spark, prep, "test")
    values, base_value, log_odds = winner_attributions(spark, out, name, train, test)
    values = values.withColumn("feature", F.regexp_replace("feature", "_scaled$", ""))
    two = (S.with_classes_log_odds if log_odds else S.with_classes)(values, base_value)
    shap_dir = f"{out}/shap/{name}"
    two.write.mode("overwrite").parquet(f"{shap_dir}/values")
    written = spark.read.parquet(f"{shap_dir}/values")
    S.shap_summary(written).coalesce(1).write.mode("overwrite").parquet(f"{shap_dir}/summary")
    S.shap_waterfall(written, KEY).write.mode("overwrite").parquet(f"{shap_dir}/waterfall")
    return written.select(KEY, "feature", "class", "feature_value", "shap_value", "base_value")
