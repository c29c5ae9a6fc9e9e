"""Profiling queries over the registry's screenings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.operators import profile as prof
from screenlens.operators.cleaning import clean_features, stratified_split
from screenlens.operators.statistics import fit_scaler, impute, standardize
from screenlens.plans.prepare import DEDUPED_SCREENINGS_SQL, cleaned_split, deduped_screenings, labelled_screenings, prepared_dir, read_prepared
from screenlens.schema import FEATURES, KEY, LABEL, SENTINEL_FEATURES, scaled
from screenlens.sources.tables import screenings, sites


# Reference SQL of the profiles that SQL states exactly, over the deduplicated rows.
_DEDUPED = f"WITH d AS ({DEDUPED_SCREENINGS_SQL})\n"

ZERO_COUNTS_SQL = _DEDUPED + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS \"column\", count(*) FILTER (WHERE {f} = 0) AS n_zero FROM d" for f in SENTINEL_FEATURES
)


def _missing_sql(f: str) -> str:
    return f"({f} IS NULL OR isnan({f}))" if f in ("bmi", "diabetes_pedigree") else f"{f} IS NULL"


SITE_DATA_QUALITY_SQL = _DEDUPED + "\nUNION ALL\n".join(
    f"""SELECT d.site_id, s.site_code, '{f}' AS feature, count(*) AS n_rows,
       count(*) FILTER (WHERE {_missing_sql(f)}) AS n_null,
       count(*) FILTER (WHERE {f} = 0) AS n_zero,
       (count(*) FILTER (WHERE {_missing_sql(f)}) {'+ count(*) FILTER (WHERE ' + f + ' = 0)' if f in SENTINEL_FEATURES else ''})
         / count(*) AS missing_share
FROM d LEFT JOIN sites s ON d.site_id = s.site_id GROUP BY d.site_id, s.site_code"""
    for f in FEATURES
)

DELIVERY_DUPLICATES_SQL = """
WITH r AS (SELECT site_id, count(*) AS n_rows FROM screenings GROUP BY site_id),
     dr AS (SELECT site_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM screenings) GROUP BY site_id),
     i AS (SELECT site_id, count(DISTINCT screening_id) AS n_ids FROM screenings GROUP BY site_id)
SELECT r.site_id, n_rows, n_distinct_rows, n_ids,
       n_rows - n_distinct_rows AS exact_repeats, n_distinct_rows - n_ids AS redeliveries
FROM r JOIN dr USING (site_id) JOIN i USING (site_id)
"""

MONTHLY_OUTCOME_RATE_SQL = _DEDUPED + """
SELECT CAST(date_trunc('month', measured_at) AS DATE) AS month,
       count(outcome) AS n_labelled,
       count(*) FILTER (WHERE outcome = 1) AS n_positive,
       count(*) FILTER (WHERE outcome IS NULL) AS n_pending,
       CASE WHEN count(outcome) > 0 THEN (count(*) FILTER (WHERE outcome = 1)) / count(outcome) END AS positive_rate
FROM d GROUP BY 1
"""


def table_shape_query(spark: SparkSession, data_dir: str) -> DataFrame:
    split = stratified_split(labelled_screenings(spark, data_dir).select(KEY, LABEL))
    return prof.table_shape(split)


def head_rows_query(spark: SparkSession, data_dir: str, n: int = 5, offset: int = 0) -> DataFrame:
    return prof.head_rows(deduped_screenings(spark, data_dir), n, offset)


def null_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = deduped_screenings(spark, data_dir)
    return prof.null_counts(deduped, clean_features(deduped))


def zero_counts_query(spark: SparkSession, data_dir: str, listed: Sequence[str] = SENTINEL_FEATURES) -> DataFrame:
    return prof.zero_counts(deduped_screenings(spark, data_dir), listed)


def class_distribution_query(spark: SparkSession, data_dir: str) -> DataFrame:
    split = stratified_split(labelled_screenings(spark, data_dir).select(KEY, LABEL))
    return prof.class_distribution(split)


def site_data_quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.site_feature_quality(deduped_screenings(spark, data_dir), sites(spark, data_dir))


def delivery_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.delivery_duplicates(screenings(spark, data_dir))


def arrival_lag_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.arrival_lag_profile(deduped_screenings(spark, data_dir))


def monthly_outcome_rate_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.monthly_outcome_rate(deduped_screenings(spark, data_dir))


def label_correlations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_prepared(spark, prepared_dir(spark, data_dir), "train")
    return prof.label_correlations(train)


def _train_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_split(deduped_screenings(spark, data_dir)).where(F.col("split") == "train")


def distinct_value_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.distinct_value_counts(_train_clean(spark, data_dir))


def approx_distinct_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_distinct_values(_train_clean(spark, data_dir))


def approx_feature_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_quantiles(_train_clean(spark, data_dir))


def approx_median_impute_query(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Preparation with approximate train medians (rank error n / accuracy), then scaling."""
    cleaned = cleaned_split(deduped_screenings(spark, data_dir))
    train = cleaned.where(F.col("split") == "train")
    row = train.agg(*[F.percentile_approx(f, 0.5, accuracy).alias(f) for f in FEATURES]).first()
    for f in FEATURES:
        if row[f] is None:
            raise ValueError(f"feature {f} has no non-missing train value")
    imputed = impute(cleaned, {f: float(row[f]) for f in FEATURES})
    scaler = fit_scaler(imputed.where(F.col("split") == "train"))
    out = standardize(imputed, scaler)
    return out.select(KEY, "split", "glucose", "insulin", "skin_thickness", scaled("glucose"))
