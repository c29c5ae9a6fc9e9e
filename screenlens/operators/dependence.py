"""How a model's mean risk moves when one feature of every row is set to a value.

A tree model only changes at its thresholds, so one point between each two neighbouring thresholds
stands for all values there, and the work doesn't grow with the number of distinct values. Other
models are asked at every distinct value; these travel to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenlens.operators.saved_models import SavedModel

BLOCK_VALUES = 50_000
SUMS = "feature string, point double, total double, n_all long"


def check_trees(model: SavedModel) -> None:
    """Refuse a model with a node that has neither a probability nor a whole test."""
    for tree in model.trees:
        for node_id, n in tree.nodes.items():
            test = [n[c] for c in ("feature", "threshold", "left_id", "right_id")]
            if n["p1"] is None and None in test:
                raise ValueError(f"node {node_id} of {model.name} has neither a probability nor a whole test")


def tree_points(model: SavedModel) -> dict[str, list[float]]:
    """Per feature, its thresholds and infinity: each stands for the values from the point before up to it."""
    cuts = {f: set() for f in model.features}
    for tree in model.trees:
        for n in tree.nodes.values():
            if n["feature"] is not None:
                cuts[n["feature"]].add(float(n["threshold"]))
    return {f: [*sorted(c), float("inf")] for f, c in cuts.items()}


def mean_risk(rows: DataFrame, model: SavedModel, points: dict[str, list[float]]) -> DataFrame:
    """(feature, point, mean_p1): the mean over all rows after setting the feature to each point.

    Every task adds up its own rows, so only sums are shuffled.
    """
    features = list(model.features)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(k, f, p) for k, f in enumerate(features) for p in points.get(f, ())]
        totals, n = np.zeros(len(asked)), 0
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            n += len(x)
            for at, (k, _, point) in enumerate(asked):
                own = x[:, k].copy()
                x[:, k] = point
                totals[at] += model.predict_numpy(x).sum()
                x[:, k] = own
        if n and asked:
            yield pa.RecordBatch.from_pydict(
                {"feature": [f for _, f, _ in asked], "point": [p for *_, p in asked], "total": totals, "n_all": [n] * len(asked)}
            )

    sums = rows.select(*features).mapInArrow(add_up, SUMS)
    return sums.groupBy("feature", "point").agg((F.sum("total") / F.sum("n_all")).alias("mean_p1"))


def _point_of(points: dict[str, list[float]]) -> Column:
    """The first point of the feature that isn't below the value."""
    of_feature = F.create_map(*[x for f, p in points.items() for x in (F.lit(f), F.array(*map(F.lit, p)))])
    return F.element_at(F.filter(of_feature[F.col("feature")], lambda p: p >= F.col("value")), 1)


def partial_dependence(rows: DataFrame, model: SavedModel, block_values: int = BLOCK_VALUES) -> DataFrame:
    """(feature, value, n_rows, mean_p1) for every distinct value of every feature.

    ``rows`` hold the model's prepared, unscaled features. They are read several times, so pass a written
    table. No rows give no result.
    """
    check_trees(model)
    stack = ", ".join(f"'{f}', `{f}`" for f in model.features)
    long = rows.selectExpr(f"stack({len(model.features)}, {stack}) AS (feature, value)")
    values = long.groupBy("feature", "value").agg(F.count("*").alias("n_rows"))
    if model.kind == "tree":
        points = tree_points(model)
        risk = mean_risk(rows, model, points)
        found = values.withColumn("point", _point_of(points)).join(risk, ["feature", "point"])
        return found.select("feature", "value", "n_rows", "mean_p1")

    n_blocks = max(1, -(-values.count() // block_values))
    block = F.pmod(F.xxhash64("feature", "value"), F.lit(n_blocks))
    unused = {f: [0.0] for f in model.features if f not in model.used_features()}
    risk = mean_risk(rows, model, unused)
    found = values.join(risk.drop("point"), "feature")
    for k in range(n_blocks):
        some: dict[str, list[float]] = {}
        for r in values.where((block == k) & ~F.col("feature").isin(list(unused))).collect():
            some.setdefault(r["feature"], []).append(r["value"])
        asked = mean_risk(rows, model, some).withColumnRenamed("point", "value")
        found = found.unionByName(values.join(asked, ["feature", "value"]))
    return found.select("feature", "value", "n_rows", "mean_p1")
