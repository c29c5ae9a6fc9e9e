"""Judging models without the hold-out: cross-validation over train rows, and a backtest by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.functions.columns import md5_key, utc_date
from screenlens.operators import metrics as M
from screenlens.operators.cleaning import clean_features
from screenlens.operators.models import MODEL_ORDER, fit_pipeline, score_pipeline
from screenlens.operators.statistics import fit_medians, impute, running_totals
from screenlens.plans.prepare import cleaned_split, deduped_screenings, labelled_screenings, prepare
from screenlens.plans.training import fit_and_score, save_model
from screenlens.schema import FEATURES, KEY, LABEL
from screenlens.session import at_once, new_version, publish, work_dir

FOLD_METRICS = ["accuracy", "precision", "recall", "f1_score"]


def with_folds(train: DataFrame, folds: int, seed: int = 42) -> DataFrame:
    """Deal the train rows of each class to folds 1, 2, ... in turn, in the split's own order."""
    hashed = train.withColumn("_h", md5_key(f"{seed}:", F.col(KEY)))
    part = F.conv(F.substring("_h", 1, 4), 16, 10).cast("int")
    placed = running_totals(hashed, [LABEL], part, [F.col("_h"), F.col(KEY)], {"_place": F.lit(1)})
    fold = (F.pmod(F.col("_place") - 1, F.lit(folds)) + 1).cast("int")
    return placed.withColumn("fold", fold).drop("_h", "_place")


def cross_validate_select(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Metrics of the four classifiers on every fold of the train rows, and which of them is best.

    Medians, scales and models of a fold come from the other folds alone. The winner by mean F1 is then
    fitted on all train rows, saved under its name and measured once on the test rows. The folds, the
    model and that measurement are published together.
    """
    out = new_version(work_dir(spark, f"cross-validation-{folds}-seed{seed}", data_dir))
    cleaned_split(deduped_screenings(spark, data_dir), seed).write.parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    with_folds(cleaned.where("split = 'train'"), folds, seed).write.parquet(f"{out}/folds")
    dealt = spark.read.parquet(f"{out}/folds")

    def score(fold: int) -> None:
        split = F.when(F.col("fold") == fold, F.lit("test")).otherwise(F.lit("train"))
        prepare(dealt.withColumn("split", split)).prepared.write.parquet(f"{out}/prepared/fold={fold}")
        rows = spark.read.parquet(f"{out}/prepared/fold={fold}")
        train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
        for name in MODEL_ORDER:
            _, scored = fit_and_score(name, train, test, seed)
            scored.join(test.select(KEY, "label"), KEY).write.parquet(f"{out}/predictions/model={name}/fold={fold}")

    at_once(spark, score, range(1, folds + 1))
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    measured = M.binary_metrics(spark.read.parquet(f"{out}/predictions"), ("model", "fold"))
    means = measured.groupBy("model").agg(F.avg("f1_score").alias("mean_f1"))
    best = means.orderBy(F.desc("mean_f1"), order).first()["model"]
    n_rows = (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_rows")
    measured.join(means, "model").select(
        "model", "fold", n_rows, *FOLD_METRICS, "mean_f1", (F.col("model") == best).alias("is_best")
    ).write.parquet(f"{out}/comparison")

    prepare(cleaned).prepared.write.partitionBy("split").parquet(f"{out}/processed")
    rows = spark.read.parquet(f"{out}/processed")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    fitted, scored = fit_and_score(best, train, test, seed)
    save_model(spark, best, fitted, train, f"{out}/models/{best}")
    labelled = scored.join(test.select(KEY, "label"), KEY).withColumn("model", F.lit(best))
    M.binary_metrics(labelled).select("model", *FOLD_METRICS).write.parquet(f"{out}/test_metrics")
    publish(spark, out)
    return spark.read.parquet(f"{out}/comparison").orderBy(order, "fold")


def yearly_backtest(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """How well a tree trained on what had arrived before each year classifies that year's screenings.

    A year's training rows were received before it began, whatever they measure, so later deliveries
    never change its model. Years without test rows, or whose training rows lack a class or all values
    of a feature, are left out.
    """
    out = new_version(work_dir(spark, f"backtest-seed{seed}", data_dir))
    rows = labelled_screenings(spark, data_dir)
    times = [F.year(utc_date(F.col(f"{event}_at"))).alias(event) for event in ("measured", "received")]
    clean_features(rows).select(KEY, *FEATURES, LABEL, F.col(LABEL).alias("label"), *times).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")

    # counts by year of receipt, summed up to each year, say which years can be judged
    per_year = rows.groupBy("received").agg(
        *[F.count_if(F.col(LABEL) == c).alias(f"class_{c}") for c in (0, 1)], *[F.count(f).alias(f) for f in FEATURES]
    ).toPandas()
    measured = [r["measured"] for r in rows.where("received >= measured").select("measured").distinct().collect()]
    years = [y for y in sorted(measured) if (per_year[per_year.received < y].drop(columns="received").sum() > 0).all()]

    results = []
    for year in years:
        train = rows.where(F.col("received") < year)
        filled = impute(rows, fit_medians(train))
        fitted = fit_pipeline(filled.where(F.col("received") < year), "decision_tree", seed=seed)
        test = filled.where((F.col("measured") == year) & (F.col("received") >= year))
        score_pipeline(fitted, test, [KEY, "label"]).write.parquet(f"{out}/predictions/year={year}")
        n_train = train.agg(F.lit(year).alias("year"), F.count("*").alias("n_train"))
        results.append(n_train)
    if not results:
        columns = "year int, n_train long, n_test long, n_positive long, accuracy double, precision double, recall double, f1_score double"
        return spark.createDataFrame([], columns)
    measured = M.binary_metrics(spark.read.parquet(f"{out}/predictions"), ("year",))
    counted = measured.join(reduce(DataFrame.unionByName, results), "year")
    n_test, n_positive = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"), F.col("tp") + F.col("fn")
    return counted.select("year", "n_train", n_test.alias("n_test"), n_positive.alias("n_positive"), *FOLD_METRICS).orderBy("year")
