"""Scoring new screening requests with saved preprocessors and models, and the
jobs that read or write the prepared training tables.

Saved artefacts (a preprocessor of eight rows, a model of at most a few hundred
nodes) are bounded by the model, not the data, so they are compiled into column
expressions and the request table is scored in one narrow pass: no shuffle apart
from the per-request deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.columns import utc_date
from screenlens.operators.saved_models import load_preprocessor, load_saved_model, prediction_from_p1
from screenlens.plans.prepare import PREPARED_COLUMNS, prepared_dir, read_prepared
from screenlens.schema import FEATURES, KEY, SENTINEL_FEATURES, scaled
from screenlens.session import work_dir
from screenlens.sources.tables import read_table, scoring_requests, sites

# Models read by the scaled view; every other model reads imputed, unscaled values.
SCALED_VIEW_MODELS = {"logistic_regression", "knn"}
TRAINED_MODELS = ["logistic_regression", "decision_tree", "random_forest", "knn"]


def first_submissions(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest submission (resubmissions carry identical content).

    A single hash aggregation on request_id; ``min_by`` keeps the whole row.
    """
    rest = [c for c in requests.columns if c != "request_id"]
    first = requests.groupBy("request_id").agg(F.min_by(F.struct(*rest), F.col("submitted_at")).alias("_r"))
    return first.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def saved_preprocessor_apply(spark: SparkSession, data_dir: str, preprocessor: str = "release_a") -> DataFrame:
    """Prepare each distinct request with a saved preprocessor: f and f_scaled per feature."""
    pre = load_preprocessor(read_table(spark, data_dir, "preprocessors"), preprocessor)
    reqs = first_submissions(scoring_requests(spark, data_dir))
    out = pre.apply(reqs, ["request_id"])
    return out.select("request_id", *FEATURES, *[scaled(f) for f in FEATURES])


def scored_requests(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """(request_id, site_id, submitted_at, channel, model, p0, p1, prediction) per distinct request."""
    m = load_saved_model(spark, data_dir, model)
    reqs = first_submissions(scoring_requests(spark, data_dir))
    p1 = m.p1()
    out = reqs.select("request_id", "site_id", "submitted_at", "channel", p1.alias("p1"))
    return out.select(
        "request_id",
        "site_id",
        "submitted_at",
        "channel",
        F.lit(model).alias("model"),
        (F.lit(1.0) - F.col("p1")).alias("p0"),
        "p1",
        prediction_from_p1(F.col("p1")).alias("prediction"),
    )


SCORED_COLUMNS = ["request_id", "site_id", "submitted_at", "model", "p0", "p1", "prediction"]


def score_requests_saved(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Score every distinct request with a saved model; writes the scored table and returns it."""
    path = f"{work_dir(spark, 'scored-requests', data_dir)}/{model}"
    scored_requests(spark, data_dir, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SCORED_COLUMNS)


def site_risk_daily(spark: SparkSession, data_dir: str, model: str = "fixed_forest") -> DataFrame:
    """Per site and UTC day of first submission: request count, positives, mean and max p1."""
    scored = scored_requests(spark, data_dir, model)
    daily = scored.groupBy("site_id", utc_date(F.col("submitted_at")).alias("day")).agg(
        F.count("*").cast("long").alias("n_requests"),
        F.count_if(F.col("prediction") == 1).cast("long").alias("n_predicted_positive"),
        F.avg("p1").alias("mean_p1"),
        F.max("p1").alias("max_p1"),
        F.count_if(F.col("channel").isNull()).cast("long").alias("n_null_channel"),
    )
    codes = sites(spark, data_dir).select("site_id", "site_code")
    return daily.join(F.broadcast(codes), "site_id", "left").select(
        "site_id", "site_code", "day", "n_requests", "n_predicted_positive", "mean_p1", "max_p1", "n_null_channel"
    )


def preprocessor_table(statistics: DataFrame, name: str) -> DataFrame:
    """Fitted statistics (feature, position, median, mean, scale) in the saved-preprocessor layout."""
    return statistics.select(
        F.lit(name).alias("preprocessor"),
        "feature",
        F.col("position").cast("int").alias("position"),
        F.col("feature").isin(*SENTINEL_FEATURES).alias("zero_is_missing"),
        F.col("median").alias("fill_value"),
        F.col("mean").alias("center"),
        F.col("scale").alias("scale"),
    )


def preprocessor_fit(spark: SparkSession, data_dir: str, name: str = "trained") -> DataFrame:
    """Save the train statistics of the preparation as a reusable preprocessor named ``name``.

    Each name is its own folder, so a refit replaces only the preprocessor of that name.
    """
    stats = spark.read.parquet(f"{prepared_dir(spark, data_dir)}/statistics")
    path = f"{work_dir(spark, 'preprocessors', data_dir)}/preprocessor={name}"
    preprocessor_table(stats, name).drop("preprocessor").coalesce(1).write.mode("overwrite").parquet(path)
    saved = spark.read.parquet(path).withColumn("preprocessor", F.lit(name))
    return saved.select(
        "preprocessor", "feature", "position", "zero_is_missing", "fill_value", "center", "scale"
    ).orderBy("position")


def view_columns(model: str) -> list:
    """The eight feature columns a model reads, under their plain names."""
    if model not in TRAINED_MODELS:
        raise ValueError(f"unknown model {model!r}; expected one of {TRAINED_MODELS}")
    if model in SCALED_VIEW_MODELS:
        return [F.col(scaled(f)).alias(f) for f in FEATURES]
    return [F.col(f) for f in FEATURES]


def feature_view(spark: SparkSession, data_dir: str, model: str = "logistic_regression", split: str = "test") -> DataFrame:
    """One split of the prepared table in the view the model reads, with its label."""
    cols = view_columns(model)
    rows = read_prepared(spark, prepared_dir(spark, data_dir), split)
    return rows.select(KEY, *cols, "label")


def processed_roundtrip(spark: SparkSession, data_dir: str, split: str = "test", view: str = "scaled") -> DataFrame:
    """Write the prepared table partitioned by split, then read back one split in one view.

    The split filter prunes the other partition's files; labels stay on their own row.
    """
    if view not in ("imputed", "scaled"):
        raise ValueError("view must be 'imputed' or 'scaled'")
    prepared = read_prepared(spark, prepared_dir(spark, data_dir))
    path = f"{work_dir(spark, 'processed-roundtrip', data_dir)}/processed"
    prepared.write.mode("overwrite").partitionBy("split").parquet(path)
    back = spark.read.parquet(path).where(F.col("split") == split)
    cols = [F.col(scaled(f)).alias(f) for f in FEATURES] if view == "scaled" else [F.col(f) for f in FEATURES]
    return back.select(KEY, *cols, "label")


def read_roundtrip_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every split of the round-tripped table, in the prepared layout."""
    path = f"{work_dir(spark, 'processed-roundtrip', data_dir)}/processed"
    return spark.read.parquet(path).select(*PREPARED_COLUMNS)
