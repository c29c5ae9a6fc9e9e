"""Train-only statistics (exact quantiles, means, spreads) and the transforms that use them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenlens.schema import FEATURES, scaled


def long_values(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot features into (keep..., feature, value) rows, value as double."""
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        list(keep), list(features), "feature", "value"
    )


def value_counts(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, value, count) over non-missing values; partial aggregation keeps the shuffle
    to one row per distinct value and map task."""
    return (
        long_values(df, features)
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count("*").alias("count"))
    )


def ranked_counts(counts: DataFrame, ranges: int = 64) -> DataFrame:
    """Add the cumulative count and the feature's total to a value-count table.

    A sketch of each feature's distinct values brackets them in ranges of about equal length. Values
    are ranked within their range, so no task ranks a whole feature, and the ranks are exact.
    """
    cuts = F.percentile_approx("value", [k / ranges for k in range(1, ranges)], 100 * ranges)
    # one row per feature
    features = counts.groupBy("feature").agg(cuts.alias("_cuts"), F.sum("count").alias("n"))
    placed = counts.join(F.broadcast(features), "feature")
    part = F.size(F.filter("_cuts", lambda cut: cut < F.col("value")))
    return running_totals(placed, ["feature"], part, [F.col("value")], {"cum": F.col("count")}).drop("_cuts")


def running_totals(
    rows: DataFrame, keys: Sequence[str], part: Column, order: Sequence[Column], totals: dict[str, Column]
) -> DataFrame:
    """Add running sums over all rows of each key, in order, the row itself included.

    ``part`` numbers ranges of the order, ascending. Each range is summed on its own and starts from
    what the ranges before it add up to, so no task sees more than one range of a key.
    """
    keys = list(keys)
    rows = rows.withColumn("_part", part)
    sums = rows.groupBy(*keys, "_part").agg(*[F.sum(c).alias(f"_{name}") for name, c in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*keys, "_part", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in totals])
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.join(before, [*keys, "_part"])
    summed = {name: F.sum(c).over(within) + F.col(f"_{name}") for name, c in totals.items()}
    return joined.withColumns(summed).drop("_part", *[f"_{name}" for name in totals])


def value_at_rank(rank: Column) -> Column:
    """Aggregate: the value at 1-based rank ``rank`` of a ranked count table."""
    return F.min(F.when(F.col("cum") >= rank, F.col("value")))


def median_table(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Exact median and count of non-missing values per feature (mean of the two middle values)."""
    # kept, as bracketing and ranking each read the counts; a lost executor's part is counted again
    ranked = ranked_counts(value_counts(df, features).cache())
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    return ranked.groupBy("feature").agg(
        ((value_at_rank(lo) + value_at_rank(hi)) / 2).alias("median"),
        F.first("n").cast("long").alias("n_values"),
    )


def _order_features(rows, features: Sequence[str]):
    pos = {f: i for i, f in enumerate(features)}
    return sorted(rows, key=lambda r: pos[r["feature"]])


def fit_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, float]:
    """Collect the (one row per feature) median table; a feature without values is an error."""
    rows = {r["feature"]: r["median"] for r in median_table(df, features).collect()}
    for f in features:
        if rows.get(f) is None:
            raise ValueError(f"feature {f} has no non-missing train value; it cannot be imputed")
    return {f: float(rows[f]) for f in features}


def impute(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Replace missing values with the given fill values (medians as literals)."""
    return df.withColumns({f: F.coalesce(F.col(f), F.lit(v)) for f, v in fills.items()})


def scaler_table(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean, population standard deviation (1 when 0) and count per feature, one pass."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_pop(f).alias(f"{f}__std")]
    row = df.agg(F.count("*").alias("_n"), *aggs)
    stack = ", ".join(f"'{f}', `{f}__mean`, `{f}__std`" for f in features)
    long = row.selectExpr("_n", f"stack({len(features)}, {stack}) as (feature, mean, std)")
    return long.select(
        "feature",
        "mean",
        F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")).alias("scale"),
        F.col("_n").cast("long").alias("n"),
    )


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Collect (mean, scale) per feature."""
    return {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in scaler_table(df, features).collect()}


def standardize(df: DataFrame, scaler: dict[str, tuple[float, float]], suffix: bool = True) -> DataFrame:
    """(x - mean) / scale per feature; into f_scaled columns, or in place when suffix is False."""
    exprs = {
        (scaled(f) if suffix else f): (F.col(f) - F.lit(m)) / F.lit(s) for f, (m, s) in scaler.items()
    }
    return df.withColumns(exprs)


def statistics_frame(spark, medians: dict[str, float], scaler: dict[str, tuple[float, float]]) -> DataFrame:
    """The fitted statistics as a table (feature, position, median, mean, scale)."""
    rows = [(f, i + 1, medians[f], scaler[f][0], scaler[f][1]) for i, f in enumerate(medians)]
    return spark.createDataFrame(rows, "feature string, position int, median double, mean double, scale double")
