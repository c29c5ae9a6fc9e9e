"""Preparation: deduplicate, clean, split, impute and standardise labelled screenings.

Every statistic is fitted on train rows only, so test rows never change a value that
train rows see.  The job form writes the cleaned table, the processed table partitioned
by split, the fitted statistics and a small report, each replacing earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators.cleaning import clean_features, dedupe_screenings, stratified_split
from screenlens.operators.statistics import (
    fit_medians,
    fit_scaler,
    impute,
    median_table,
    scaler_table,
    standardize,
    statistics_frame,
)
from screenlens.schema import FEATURES, KEY, LABEL, SENTINEL_FEATURES, scaled
from screenlens.session import input_mark, new_version, publish, published, work_dir
from screenlens.sources.tables import screenings, table_address

PREPARED_COLUMNS = [KEY, "split", *FEATURES, *[scaled(f) for f in FEATURES], "label"]


# Reference SQL of the deduplication: the first delivery of every screening_id.
DEDUPED_SCREENINGS_SQL = """
SELECT screening_id, site_id, batch_id, measured_at, received_at, pregnancies, glucose,
       blood_pressure, skin_thickness, insulin, bmi, diabetes_pedigree, age, outcome, source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY screening_id ORDER BY received_at, batch_id) AS rn
  FROM screenings
) WHERE rn = 1
"""


def deduped_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """dedupe_screenings over the registry's screenings table."""
    return dedupe_screenings(screenings(spark, data_dir))


def labelled_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated screenings that carry an outcome."""
    return deduped_screenings(spark, data_dir).where(F.col(LABEL).isNotNull())


def cleaned_split(deduped: DataFrame, seed: int = 42, listed: Sequence[str] = SENTINEL_FEATURES) -> DataFrame:
    """Labelled rows with cleaned features and their split, before imputation."""
    labelled = deduped.where(F.col(LABEL).isNotNull())
    return stratified_split(clean_features(labelled, listed), seed=seed)


@dataclass
class Preparation:
    """A fitted preparation: the processed rows and the train statistics behind them."""

    prepared: DataFrame
    medians: dict[str, float]
    scaler: dict[str, tuple[float, float]]

    def statistics(self) -> DataFrame:
        return statistics_frame(self.prepared.sparkSession, self.medians, self.scaler)


def prepare(cleaned: DataFrame) -> Preparation:
    """Impute with train medians, then standardise with train mean and population std."""
    train = cleaned.where(F.col("split") == "train")
    medians = fit_medians(train)
    imputed = impute(cleaned, medians)
    scaler = fit_scaler(imputed.where(F.col("split") == "train"))
    prepared = standardize(imputed, scaler).withColumn("label", F.col(LABEL))
    return Preparation(prepared.select(*PREPARED_COLUMNS), medians, scaler)


def preparation_report(cleaned: DataFrame) -> DataFrame:
    """Rows, missing values per feature and class shares, per split: (split, item, value)."""
    missing = [F.count_if(F.col(f).isNull()).cast("double").alias(f"missing_{f}") for f in FEATURES]
    per_split = cleaned.groupBy("split").agg(F.count("*").cast("double").alias("rows"), *missing)
    items = ["rows", *[f"missing_{f}" for f in FEATURES]]
    stack = ", ".join(f"'{i}', `{i}`" for i in items)
    counts = per_split.selectExpr("split", f"stack({len(items)}, {stack}) as (item, value)")
    classes = cleaned.groupBy("split", LABEL).count()
    shares = classes.selectExpr(
        "split",
        f"concat('share_class_', {LABEL}) as item",
        "bround(100 * count / sum(count) over (partition by split), 2) as value",
    )
    return counts.unionByName(shares)


def run_prepare(deduped: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """The preprocessing job; returns the processed table as written to ``out_dir``."""
    spark = deduped.sparkSession
    cleaned_path, processed_path = f"{out_dir}/cleaned", f"{out_dir}/processed"
    cleaned_split(deduped, seed).write.mode("overwrite").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    prep = prepare(cleaned)
    prep.prepared.write.mode("overwrite").partitionBy("split").parquet(processed_path)
    prep.statistics().coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/statistics")
    preparation_report(cleaned).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/report")
    return read_prepared(spark, out_dir)


def read_prepared(spark: SparkSession, out_dir: str, split: str | None = None) -> DataFrame:
    """The processed table written by run_prepare, optionally one split (partition-pruned)."""
    df = spark.read.parquet(f"{out_dir}/processed")
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select(*PREPARED_COLUMNS)


def _prepared_base(spark: SparkSession, data_dir: str, seed: int) -> str:
    mark = input_mark(spark, table_address(data_dir, "screenings"))
    return work_dir(spark, f"prepare-seed{seed}-{mark}", data_dir)


def prepare_and_publish(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """Run the preprocessing job into a new version and publish it; returns its folder."""
    out = new_version(_prepared_base(spark, data_dir, seed))
    run_prepare(deduped_screenings(spark, data_dir), out, seed)
    publish(spark, out)
    return out


def prepared_dir(spark: SparkSession, data_dir: str, seed: int = 42) -> str:
    """The folder of the processed tables for ``data_dir``; prepares them when absent."""
    return published(spark, _prepared_base(spark, data_dir, seed)) or prepare_and_publish(spark, data_dir, seed)


# Queries over (spark, data_dir) -------------------------------------------------------


def dedupe_screenings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per screening_id, its first delivery."""
    return deduped_screenings(spark, data_dir)


def zeros_to_null_query(
    spark: SparkSession, data_dir: str, listed: Sequence[str] = SENTINEL_FEATURES
) -> DataFrame:
    """Cleaned features of every deduplicated screening."""
    return clean_features(deduped_screenings(spark, data_dir), listed).select(KEY, *FEATURES, LABEL)


def stratified_split_query(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """(screening_id, outcome, split) of the labelled screenings."""
    return stratified_split(labelled_screenings(spark, data_dir).select(KEY, LABEL), seed=seed).select(
        KEY, LABEL, "split"
    )


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_split(deduped_screenings(spark, data_dir))


def median_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact train median and count of non-missing values per feature."""
    train = _cleaned(spark, data_dir).where(F.col("split") == "train")
    table = median_table(train)
    missing = [f for f in FEATURES if f not in {r["feature"] for r in table.select("feature").collect()}]
    if missing:
        raise ValueError(f"feature {missing[0]} has no non-missing train value")
    return table


def median_impute_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits filled with the train medians."""
    cleaned = _cleaned(spark, data_dir)
    medians = fit_medians(cleaned.where(F.col("split") == "train"))
    return impute(cleaned, medians).select(KEY, "split", *FEATURES)


def scaler_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train mean, population std (1 when 0) and row count of each imputed feature."""
    imputed = median_impute_query(spark, data_dir)
    return scaler_table(imputed.where(F.col("split") == "train"))


def standardize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits standardised with the train mean and scale."""
    imputed = median_impute_query(spark, data_dir)
    scaler = fit_scaler(imputed.where(F.col("split") == "train"))
    return standardize(imputed, scaler, suffix=False).select(KEY, "split", *FEATURES)


def prepare_training_tables_query(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Run the preprocessing job, publish its output for later jobs and return the processed table."""
    return read_prepared(spark, prepare_and_publish(spark, data_dir, seed))
