"""Profiling aggregates over screening tables: shapes, gaps, zeros, classes, sites, lags.

Each profile is one or two aggregations whose partial (map-side) step shrinks the data
before any shuffle; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import safe_div, utc_month
from screenlens.schema import DOUBLE_FEATURES, FEATURES, KEY, LABEL, SENTINEL_FEATURES


def _is_missing(c: str) -> F.Column:
    col = F.col(c)
    if c in DOUBLE_FEATURES:
        return col.isNull() | F.isnan(col)
    return col.isNull()


def table_shape(split_rows: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Row and column counts overall ('all') and per split, from rows carrying ``split``."""
    per = split_rows.groupBy("split").agg(F.count("*").alias("n"))
    both = per.select(
        F.sum(F.when(F.col("split") == "train", F.col("n")).otherwise(0)).alias("train"),
        F.sum(F.when(F.col("split") == "test", F.col("n")).otherwise(0)).alias("test"),
    ).withColumn("all", F.col("train") + F.col("test"))
    long = both.unpivot([], ["all", "train", "test"], "scope", "n_rows")
    return long.select(
        "scope",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in columns]).alias("column_names"),
    )


def head_rows(df: DataFrame, n: int = 5, offset: int = 0, key: str = KEY) -> DataFrame:
    """The first n rows by key after skipping ``offset``; a bounded top-k, not a full sort."""
    return df.orderBy(key).offset(offset).limit(n) if offset else df.orderBy(key).limit(n)


def null_counts(deduped: DataFrame, cleaned: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Missing values per column, 'raw' (NULL or NaN) and 'cleaned' (after zeros_to_null)."""

    def one(df: DataFrame, stage: str) -> DataFrame:
        row = df.agg(F.count("*").alias("_rows"), *[F.count_if(_is_missing(c)).alias(c) for c in columns])
        long = row.unpivot(["_rows"], list(columns), "column", "n_missing")
        return long.select(
            "column",
            F.lit(stage).alias("stage"),
            F.col("n_missing").cast("long").alias("n_missing"),
            F.col("_rows").cast("long").alias("n_rows"),
        )

    return one(deduped, "raw").unionByName(one(cleaned, "cleaned"))


def zero_counts(df: DataFrame, listed: Sequence[str] = SENTINEL_FEATURES) -> DataFrame:
    """Values equal to 0 in each listed column (NULL and NaN are not zeros)."""
    row = df.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in listed])
    return row.unpivot([], list(listed), "column", "n_zero").select(
        "column", F.col("n_zero").cast("long").alias("n_zero")
    )


def class_distribution(split_rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Percent of each class per split, two decimals with halves to even, most frequent first."""
    counts = split_rows.groupBy("split", F.col(label).alias("label")).agg(F.count("*").alias("n"))
    per_split = Window.partitionBy("split")
    order = Window.partitionBy("split").orderBy(F.desc("n"), "label")
    return counts.select(
        "split",
        "label",
        "n",
        F.bround(F.lit(100.0) * F.col("n") / F.sum("n").over(per_split), 2).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def site_counts(deduped: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per site: rows, and per feature the NULL/NaN values (``f__null``) and zeros (``f__zero``)."""
    aggs = [F.count("*").alias("n_rows")]
    for f in features:
        aggs += [F.count_if(_is_missing(f)).alias(f"{f}__null"), F.count_if(F.col(f) == 0).alias(f"{f}__zero")]
    return deduped.groupBy("site_id").agg(*aggs)


def site_quality_long(per_site: DataFrame, site_table: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The per-site counts of ``site_counts`` as one row per site and feature with its code."""
    stack = ", ".join(f"'{f}', `{f}__null`, `{f}__zero`" for f in features)
    long = per_site.selectExpr("site_id", "n_rows", f"stack({len(features)}, {stack}) as (feature, n_null, n_zero)")
    sentinel = F.col("feature").isin(*SENTINEL_FEATURES)
    share = F.when(sentinel, (F.col("n_null") + F.col("n_zero")) / F.col("n_rows")).otherwise(
        F.col("n_null") / F.col("n_rows")
    )
    codes = site_table.select("site_id", "site_code")
    return long.join(codes, "site_id", "left").select(
        "site_id",
        "site_code",
        "feature",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        F.col("n_zero").cast("long").alias("n_zero"),
        share.cast("double").alias("missing_share"),
    )


def site_feature_quality(
    deduped: DataFrame, site_table: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Per site and feature: rows, NULL/NaN values, zeros and the share not recorded."""
    return site_quality_long(site_counts(deduped, features), site_table, features)


def delivery_duplicates(raw: DataFrame, key: str = KEY) -> DataFrame:
    """Per site: rows, distinct rows, distinct ids, exact repeats and re-deliveries.

    Distinct rows come from one shuffle on every column (NULL equals NULL, NaN equals
    NaN); the id counts from a second, narrow one on (site, key).
    """
    per_row = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
    rows = per_row.groupBy("site_id").agg(
        F.sum("_copies").alias("n_rows"), F.count("*").alias("n_distinct_rows")
    )
    ids = raw.select("site_id", key).distinct().groupBy("site_id").agg(F.count("*").alias("n_ids"))
    out = rows.join(ids, "site_id")
    return out.select(
        "site_id",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_distinct_rows").cast("long").alias("n_distinct_rows"),
        F.col("n_ids").cast("long").alias("n_ids"),
        (F.col("n_rows") - F.col("n_distinct_rows")).cast("long").alias("exact_repeats"),
        (F.col("n_distinct_rows") - F.col("n_ids")).cast("long").alias("redeliveries"),
    )


def arrival_lag_profile(deduped: DataFrame) -> DataFrame:
    """Per site and measurement month: lag counts, exact median lag, max lag, late rows.

    Lags are counted by the minute first. Only those of the minutes that hold the middle ranks are
    then ranked one by one, so no task sorts a whole site and month.
    """
    group = ["site_id", "month"]
    rows = deduped.select(
        "site_id",
        utc_month(F.col("measured_at")).alias("month"),
        (F.unix_micros("received_at") - F.unix_micros("measured_at")).alias("lag"),
    ).withColumn("minute", F.floor(F.col("lag") / F.lit(60_000_000)))
    days = F.col("lag") / F.lit(86_400_000_000.0)
    minutes = rows.groupBy(*group, "minute").agg(
        F.count("*").alias("n"), F.max(days).alias("longest"), F.count_if(days > 30).alias("late")
    )
    totals = minutes.groupBy(*group).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.max("longest").alias("max_lag_days"),
        F.sum("late").cast("long").alias("n_late_30d"),
    )
    upto = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    ranked = minutes.where("minute IS NOT NULL").select(
        *group,
        "minute",
        (F.sum("n").over(upto) - F.col("n")).alias("before"),
        F.col("n"),
        F.sum("n").over(Window.partitionBy(*group)).alias("total"),
    )
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = ranked.where((F.col("before") <= high) & (F.col("before") + F.col("n") > low)).drop("n")
    place = F.row_number().over(Window.partitionBy(*group, "minute").orderBy("lag")) - 1 + F.col("before")
    medians = (
        rows.join(middle, [*group, "minute"])
        .withColumn("place", place)
        .where((F.col("place") == low) | (F.col("place") == high))
        .groupBy(*group)
        .agg(F.avg(days).alias("median_lag_days"))
    )
    return totals.join(medians, group, "left").select(*group, "n_rows", "median_lag_days", "max_lag_days", "n_late_30d")


def monthly_outcome_rate(deduped: DataFrame) -> DataFrame:
    """Labelled, positive and pending rows and the positive rate per measurement month."""
    month = utc_month(F.col("measured_at")).alias("month")
    out = deduped.groupBy(month).agg(
        F.count(LABEL).cast("long").alias("n_labelled"),
        F.count_if(F.col(LABEL) == 1).cast("long").alias("n_positive"),
        F.count_if(F.col(LABEL).isNull()).cast("long").alias("n_pending"),
    )
    return out.withColumn(
        "positive_rate", F.try_divide(F.col("n_positive").cast("double"), F.col("n_labelled").cast("double"))
    )


def label_correlations(train: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by absolute value."""
    row = train.agg(F.count("*").alias("n"), *[F.corr(f, F.col(label).cast("double")).alias(f) for f in features])
    long = row.unpivot(["n"], list(features), "feature", "corr")
    corr = F.when(F.isnan("corr"), F.lit(None)).otherwise(F.col("corr"))
    long = long.select("feature", F.col("n").cast("long").alias("n"), corr.alias("corr"))
    order = Window.orderBy(F.desc_nulls_last(F.abs("corr")), "feature")
    return long.withColumn("rank", F.row_number().over(order).cast("int"))


def distinct_value_counts(train_clean: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Exact distinct non-missing values and missing count per feature (one shuffle of pairs)."""
    from screenlens.operators.statistics import long_values

    long = long_values(train_clean, features)
    return long.groupBy("feature").agg(
        F.count_distinct("value").cast("long").alias("n_distinct"),
        F.count_if(F.col("value").isNull()).cast("long").alias("n_missing"),
    )


def approx_distinct_values(train_clean: DataFrame, features: Sequence[str] = FEATURES, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per feature in one pass with fixed-size sketches."""
    row = train_clean.agg(*[F.approx_count_distinct(f, rsd).alias(f) for f in features])
    return row.unpivot([], list(features), "feature", "approx_distinct").select(
        "feature", F.col("approx_distinct").cast("long").alias("approx_distinct")
    )


def approx_quantiles(
    train_clean: DataFrame,
    features: Sequence[str] = FEATURES,
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantiles per feature (rank error at most n / accuracy), exact n."""
    aggs = [F.count(f).alias(f"{f}__n") for f in features]
    aggs += [F.percentile_approx(f, list(probs), accuracy).alias(f"{f}__q") for f in features]
    row = train_clean.agg(*aggs)
    stack = ", ".join(f"'{f}', `{f}__n`, `{f}__q`" for f in features)
    long = row.selectExpr(f"stack({len(features)}, {stack}) as (feature, n, qs)")
    probs_arr = F.array(*[F.lit(float(p)) for p in probs])
    zipped = long.select("feature", "n", F.explode(F.arrays_zip(probs_arr.alias("q"), F.col("qs").alias("value"))).alias("z"))
    return zipped.select(
        "feature", F.col("z.q").alias("q"), F.col("z.value").cast("double").alias("value"), F.col("n").cast("long").alias("n")
    )
