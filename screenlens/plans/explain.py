"""Shapley explanations of the saved models on the test split and on every screening.

Rows are prepared with the model's own saved preprocessor.  The background is the
100 train rows with the smallest MD5 of '7:<screening_id>', a bounded set that is the
only thing collected to the driver; attributions are computed on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators import dependence
from screenlens.operators import shapley as S
from screenlens.operators.saved_models import FIXED_MODELS, LINEAR_MODELS, TREE_MODELS, SavedModel, load_saved_model
from screenlens.plans.fixed_models import split_rows
from screenlens.plans.prepare import deduped_screenings
from screenlens.schema import FEATURES, KEY, scaled
from screenlens.session import input_mark, new_version, saved_table, work_dir
from screenlens.sources.tables import sites, table_address

SHAP_COLUMNS = [KEY, "feature", "class", "feature_value", "shap_value", "base_value"]


def prepared_rows(rows: DataFrame, model: SavedModel) -> DataFrame:
    """key plus the model's prepared (filled, unscaled) feature values."""
    return rows.select(KEY, *[model.preprocessor.value(f).alias(f) for f in model.features])


def background_matrix(split: DataFrame, model: SavedModel) -> np.ndarray:
    """The background rows among split screenings, prepared for ``model``, as a (n, d) matrix in feature order."""
    train = split.where(F.col("split") == "train")
    bg = prepared_rows(S.background_rows(train, KEY), model).collect()
    return np.array([[float(r[f]) for f in model.features] for r in bg]).reshape(len(bg), len(model.features))


def _explainer(model: SavedModel, bg: np.ndarray, how: str):
    if how == "tree":
        if model.kind != "tree":
            raise ValueError(f"{model.name} is not a tree model")
        return S.tree_explainer(model, bg)
    if how == "linear":
        if model.kind != "linear":
            raise ValueError(f"{model.name} is not a linear model")
        return S.linear_explainer(model, bg)
    if how == "sampled":
        return S.PermutationShapExplainer(model.predict_numpy, bg, cells=model.cells)
    return S.CoalitionShapExplainer(model.predict_numpy, bg, cells=model.cells)


def explain_fixed(spark: SparkSession, data_dir: str, model: str, how: str, rows: DataFrame | None = None) -> DataFrame:
    """Class-1 attributions (key, feature, feature_value, shap_value) and the base value."""
    m = load_saved_model(spark, data_dir, model)
    split = split_rows(spark, data_dir)
    explainer = _explainer(m, background_matrix(split, m), how)
    if rows is None:
        rows = split.where(F.col("split") == "test")
    prepared = prepared_rows(rows, m)
    if how == "linear":
        pre = m.preprocessor
        prepared = prepared.select(
            KEY, *[((F.col(f) - F.lit(pre.center[f])) / F.lit(pre.scale[f])).alias(scaled(f)) for f in m.features]
        )
        values = S.explain_rows(prepared, KEY, [scaled(f) for f in m.features], explainer)
        values = values.withColumn("feature", F.regexp_replace("feature", "_scaled$", ""))
    else:
        values = S.explain_rows(prepared, KEY, m.features, explainer)
    return values, explainer.base_value


def shap_tree(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Exact interventional Shapley values of a saved tree model, both classes."""
    if model not in TREE_MODELS:
        raise ValueError(f"{model!r} is not a saved tree model")
    values, base = explain_fixed(spark, data_dir, model, "tree")
    return S.with_classes(values.select(KEY, "feature", "feature_value", "shap_value"), base).select(*SHAP_COLUMNS)


def shap_linear(spark: SparkSession, data_dir: str, model: str = "fixed_linear") -> DataFrame:
    """Shapley values of a saved linear model in log-odds, both classes."""
    if model not in LINEAR_MODELS:
        raise ValueError(f"{model!r} is not a saved linear model")
    values, base = explain_fixed(spark, data_dir, model, "linear")
    return S.with_classes_log_odds(values.select(KEY, "feature", "feature_value", "shap_value"), base).select(
        *SHAP_COLUMNS
    )


def shap_agnostic(spark: SparkSession, data_dir: str, model: str = "fixed_tree") -> DataFrame:
    """Exact Shapley values from class-1 probabilities alone, any saved model."""
    if model not in FIXED_MODELS:
        raise ValueError(f"unknown model {model!r}")
    values, base = explain_fixed(spark, data_dir, model, "coalition")
    return S.with_classes(values.select(KEY, "feature", "feature_value", "shap_value"), base).select(*SHAP_COLUMNS)


def shap_agnostic_sampled(spark: SparkSession, data_dir: str, model: str = "fixed_tree") -> DataFrame:
    """Black-box Shapley values of class 1 estimated from sampled feature orders.

    For models with too many features to enumerate every coalition; the attributions
    of each row still add up exactly from the base value to its prediction.
    """
    if model not in FIXED_MODELS:
        raise ValueError(f"unknown model {model!r}")
    values, base = explain_fixed(spark, data_dir, model, "sampled")
    return values.select(KEY, "feature", "feature_value", "shap_value", F.lit(base).alias("base_value"))


def shap_base_value(spark: SparkSession, data_dir: str, models: Sequence[str] = FIXED_MODELS) -> DataFrame:
    """Mean model output over the background: p1 for trees, log-odds for linear models."""
    train = split_rows(spark, data_dir).where(F.col("split") == "train")
    bg = S.background_rows(train, KEY)
    loaded = [load_saved_model(spark, data_dir, m) for m in models]
    outs = [F.avg(m.log_odds() if m.kind == "linear" else m.p1()).alias(f"_b{i}") for i, m in enumerate(loaded)]
    row = bg.agg(F.count("*").cast("int").alias("n_background"), *outs)
    stack = ", ".join(f"'{m.name}', `_b{i}`" for i, m in enumerate(loaded))
    return row.selectExpr(f"stack({len(loaded)}, {stack}) as (model, base_value)", "n_background").select(
        "model", "n_background", "base_value"
    )


def shap_summary(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Features ranked by mean |Shapley value| over the test rows, per class."""
    return S.shap_summary(shap_tree(spark, data_dir, model))


def shap_waterfall(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Per test row, class-1 bars by size with the running total from base to p1."""
    return S.shap_waterfall(shap_tree(spark, data_dir, model), KEY)


def partial_dependence(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Mean risk of all test rows at every value a measurement takes, to see how the model reads it."""
    m = load_saved_model(spark, data_dir, model)
    address = new_version(work_dir(spark, f"dependence-{model}", data_dir))
    prepared_rows(split_rows(spark, data_dir).where(F.col("split") == "test"), m).write.parquet(address)
    return dependence.partial_dependence(spark.read.parquet(address), m)


# Every screening, in resumable pieces --------------------------------------------------


def piece_of(key: F.Column, n_pieces: int) -> F.Column:
    """Stable piece number of a key, independent of partitioning."""
    return F.pmod(F.xxhash64(key), F.lit(n_pieces)).cast("int")


def explain_in_pieces(
    rows: DataFrame, explain, out_dir: str, n_pieces: int, stop_after: int | None = None
) -> list[int]:
    """Explain ``rows`` piece by piece into ``out_dir/piece=<k>``, recording finished pieces.

    A piece is written whole (overwriting any partial attempt) and only then marked
    done, so a restart redoes at most the piece that was running and never writes a
    finished piece twice.  Returns the pieces written in this run.
    """
    spark = rows.sparkSession
    done_path = f"{out_dir}/_progress"
    progress = saved_table(spark, done_path)
    done = {r["piece"] for r in progress.collect()} if progress is not None else set()
    written = []
    tagged = rows.withColumn("_piece", piece_of(F.col(KEY), n_pieces))
    for k in range(n_pieces):
        if k in done:
            continue
        if stop_after is not None and len(written) >= stop_after:
            break
        piece = explain(tagged.where(F.col("_piece") == k).drop("_piece"))
        piece.write.mode("overwrite").parquet(f"{out_dir}/piece={k}")
        spark.createDataFrame([(k,)], "piece int").write.mode("append").parquet(done_path)
        written.append(k)
    return written


def explain_all_rows_resumable(
    spark: SparkSession,
    data_dir: str,
    model: str = "fixed_forest",
    n_pieces: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Class-1 tree Shapley values of every deduplicated screening, written in pieces."""
    m = load_saved_model(spark, data_dir, model)
    explainer = S.tree_explainer(m, background_matrix(split_rows(spark, data_dir), m))
    base = explainer.base_value
    names = ("screenings", "preprocessors", "model_terms", "model_nodes")
    mark = input_mark(spark, *(table_address(data_dir, name) for name in names))
    out_dir = work_dir(spark, f"explain-all-{model}-{n_pieces}-{mark}", data_dir)

    def explain(rows: DataFrame) -> DataFrame:
        values = S.explain_rows(prepared_rows(rows, m), KEY, m.features, explainer)
        return values.withColumn("base_value", F.lit(base))

    explain_in_pieces(deduped_screenings(spark, data_dir), explain, out_dir, n_pieces, stop_after)
    return read_pieces(spark, out_dir)


def read_pieces(spark: SparkSession, out_dir: str) -> DataFrame:
    """The attribution table written so far (only finished pieces are visible)."""
    done = [r["piece"] for r in spark.read.parquet(f"{out_dir}/_progress").collect()]
    paths = [f"{out_dir}/piece={k}" for k in sorted(set(done))]
    return spark.read.parquet(*paths).select(KEY, "feature", "feature_value", "shap_value", "base_value")


def shap_by_site(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Per site and feature: mean |value| and mean value of every screening's attributions."""
    values = explain_all_rows_resumable(spark, data_dir, model)
    site_of = deduped_screenings(spark, data_dir).select(KEY, "site_id")
    joined = values.join(site_of, KEY)
    g = joined.groupBy("site_id", "feature").agg(
        F.count("*").cast("long").alias("n_rows"),
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"),
        F.avg("shap_value").alias("mean_shap"),
    )
    from pyspark.sql import Window

    order = Window.partitionBy("site_id").orderBy(F.desc("mean_abs_shap"), "feature")
    codes = sites(spark, data_dir).select("site_id", "site_code")
    ranked = g.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.join(codes, "site_id", "left").select(
        "site_id", "site_code", "feature", "n_rows", "mean_abs_shap", "mean_shap", "rank"
    )
