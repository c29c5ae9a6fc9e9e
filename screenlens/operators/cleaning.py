"""Deduplication, sentinel cleaning and the seeded stratified split."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenlens.functions.columns import md5_key, nan_to_null
from screenlens.schema import FEATURES, KEY, LABEL, SENTINEL_FEATURES

ROWS_PER_TASK = 500_000


def dedupe_screenings(raw: DataFrame, key: str = KEY) -> DataFrame:
    """One row per key: the first delivery (earliest received_at, then lowest batch_id).

    Rows equal in every column collapse to one. All columns come back unchanged. Columns nobody reads
    are never scanned. Rows are shuffled once as they are and sorted within tasks; the number of tasks
    grows with the rows, so the memory of a task doesn't.
    """
    parts = math.ceil(raw.count() / ROWS_PER_TASK)
    if parts > 1:
        # Spark keeps a number given here, but would merge its own partitions into a few that grow with the table
        raw = raw.repartition(max(parts, raw.sparkSession.sparkContext.defaultParallelism), key)
    placed = F.col("received_at").isNotNull() & F.col("batch_id").isNotNull()
    order = Window.partitionBy(key).orderBy(F.desc("_placed"), "received_at", "batch_id")
    tagged = raw.withColumn("_placed", placed)
    # the first row is the one without a row before it
    first = tagged.withColumn("_before", F.lag(F.lit(1)).over(order)).where(F.col("_before").isNull())
    # a screening whose deliveries all lack a time or batch has no first one, so only its key is known
    return first.select(*[c if c == key else F.when(F.col("_placed"), F.col(c)).alias(c) for c in raw.columns])


def clean_features(
    df: DataFrame,
    listed: Sequence[str] = SENTINEL_FEATURES,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Features as double; NaN becomes NULL everywhere, 0 becomes NULL in the listed columns.

    Other columns are kept as they are, and no row is dropped.
    """
    unknown = set(listed) - set(features)
    if unknown:
        raise ValueError(f"listed columns are not features: {sorted(unknown)}")
    out = {}
    for f in features:
        v = nan_to_null(F.col(f).cast("double"))
        if f in listed:
            v = F.when(v == F.lit(0.0), F.lit(None).cast("double")).otherwise(v)
        out[f] = v
    return df.withColumns(out)


def zeros_to_null(
    deduped: DataFrame, listed: Sequence[str] = SENTINEL_FEATURES
) -> DataFrame:
    """The cleaned features of every deduplicated screening, with its outcome."""
    return clean_features(deduped, listed).select(KEY, *FEATURES, LABEL)


def _class_quotas(counts: dict[int, int], test_fraction: float) -> dict[int, int]:
    """Train rows per class: floor shares, then the largest remainders, lower label first."""
    n = sum(counts.values())
    n_test = math.ceil(test_fraction * n)
    n_train = n - n_test
    quotas, remainders = {}, []
    for label in sorted(counts):
        exact = counts[label] * n_train
        quotas[label] = exact // n
        remainders.append((-(exact % n), label))
    left = n_train - sum(quotas.values())
    for _, label in sorted(remainders)[:left]:
        quotas[label] += 1
    return quotas


def stratified_split(
    labelled: DataFrame,
    seed: int = 42,
    test_fraction: float = 0.2,
    key: str = KEY,
    label: str = LABEL,
    bucket_digits: int = 4,
) -> DataFrame:
    """Seeded train/test split with exact per-class counts; adds a ``split`` column.

    Within a class rows are ordered by the hex MD5 of '<seed>:<key>', then by key, and
    the first quota rows are train.  No task ever sees a whole class: rows are counted
    per (class, hash prefix), and only the rows of the one bucket that holds a class's
    cut-off are ranked.  The last train row of each class then decides every row's split
    where it lies.  Rows of equal key share a split.
    """
    hashed = labelled.withColumn("_h", md5_key(f"{seed}:", F.col(key)))
    bucket = F.substring("_h", 1, bucket_digits)
    # at most 16^bucket_digits rows per class
    buckets: dict[int, list[tuple[str, int]]] = {}
    for r in hashed.groupBy(label, bucket.alias("_b")).count().collect():
        buckets.setdefault(r[label], []).append((r["_b"], r["count"]))
    counts = {c: sum(n for _, n in found) for c, found in buckets.items()}
    if None in counts:
        raise ValueError("the split needs labelled rows only")
    singles = sorted(c for c, n in counts.items() if n == 1)
    if singles:
        raise ValueError(f"class {singles[0]} has exactly one row; it cannot be split")
    if not counts:
        return labelled.withColumn("split", F.lit("train")).where(F.lit(False))

    at_cut, need = F.lit(False), F.lit(None).cast("long")
    for c, quota in _class_quotas(counts, test_fraction).items():
        for b, n in sorted(buckets[c], key=lambda found: found[0] or ""):
            if 0 < quota <= n:
                here = (F.col(label) == c) & (bucket == b)
                at_cut, need = at_cut | here, F.when(here, F.lit(quota)).otherwise(need)
            quota -= n
    rank = F.row_number().over(Window.partitionBy(label).orderBy("_h", key))
    ranked = hashed.where(at_cut).select(label, key, "_h", need.alias("_need"), rank.alias("_rank"))
    is_train = F.lit(False)
    for r in ranked.where(F.col("_rank") == F.col("_need")).collect():
        before = (F.col("_h") < r["_h"]) | ((F.col("_h") == r["_h"]) & (F.col(key) <= r[key]))
        is_train = is_train | ((F.col(label) == r[label]) & before)
    return hashed.select(*labelled.columns, F.when(is_train, F.lit("train")).otherwise(F.lit("test")).alias("split"))
