"""Saved preprocessors and models stored as tables, and how to score with them.

A preprocessor is one row per feature (fill value, centre, scale, whether zero means
missing).  A linear model is one row per term; a tree model one row per node.  These
artefacts are small and bounded by the model's size, so they are read once on the
driver and compiled into column expressions: scoring then runs as generated JVM code
inside the scan's stage, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenlens.schema import FEATURES, scaled
from screenlens.sources.tables import read_table

# Models stored in the model tables, in their declared order.
FIXED_MODELS = ["fixed_linear", "fixed_linear_b", "fixed_tree", "fixed_stump", "fixed_forest"]
TREE_MODELS = ["fixed_tree", "fixed_stump", "fixed_forest"]
LINEAR_MODELS = ["fixed_linear", "fixed_linear_b"]
MOST_ANSWERS = 10  # inner nodes of a tree whose leaves are looked up in a table


@dataclass
class Preprocessor:
    """Fill, centre and scale per feature, in position order."""

    name: str
    features: list[str]
    fill: dict[str, float]
    center: dict[str, float]
    scale: dict[str, float]
    zero_is_missing: dict[str, bool]

    def value(self, f: str, src: Callable[[str], Column] = F.col) -> Column:
        """The prepared (filled, unscaled) value of feature f as a double."""
        raw = src(f).cast("double")
        missing = raw.isNull() | F.isnan(raw)
        if self.zero_is_missing[f]:
            missing = missing | (raw == F.lit(0.0))
        return F.when(missing, F.lit(self.fill[f])).otherwise(raw)

    def scaled_value(self, f: str, src: Callable[[str], Column] = F.col) -> Column:
        return (self.value(f, src) - F.lit(self.center[f])) / F.lit(self.scale[f])

    def apply(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """keep columns, then f and f_scaled for every feature."""
        vals = [self.value(f).alias(f) for f in self.features]
        return df.select(*keep, *vals).withColumns(
            {scaled(f): (F.col(f) - F.lit(self.center[f])) / F.lit(self.scale[f]) for f in self.features}
        )

    def apply_numpy(self, x: np.ndarray) -> np.ndarray:
        """Scale an (n, d) matrix of prepared values in feature order."""
        c = np.array([self.center[f] for f in self.features])
        s = np.array([self.scale[f] for f in self.features])
        return (x - c) / s


def load_preprocessor(table: DataFrame, name: str) -> Preprocessor:
    rows = table.where(F.col("preprocessor") == name).orderBy("position").collect()
    if not rows:
        raise ValueError(f"unknown preprocessor {name!r}")
    feats = [r["feature"] for r in rows]
    return Preprocessor(
        name,
        feats,
        {r["feature"]: float(r["fill_value"]) for r in rows},
        {r["feature"]: float(r["center"]) for r in rows},
        {r["feature"]: float(r["scale"]) for r in rows},
        {r["feature"]: bool(r["zero_is_missing"]) for r in rows},
    )


@dataclass
class Tree:
    """Nodes by id: inner nodes (feature, threshold, left, right), leaves (p1)."""

    nodes: dict[int, dict]
    tables: dict[tuple, np.ndarray] = field(default_factory=dict, repr=False, compare=False)

    def expr(self, value: Callable[[str], Column], node_id: int = 0) -> Column:
        n = self.nodes[node_id]
        if n["p1"] is not None and n["feature"] is None:
            return F.lit(float(n["p1"]))
        return F.when(
            value(n["feature"]) <= F.lit(float(n["threshold"])), self.expr(value, n["left_id"])
        ).otherwise(self.expr(value, n["right_id"]))

    def features(self) -> set[str]:
        return {n["feature"] for n in self.nodes.values() if n["feature"] is not None}

    def leaves(self, features: Sequence[str]) -> list[tuple[float, dict[str, tuple[float, float]]]]:
        """Every leaf as (p1, {feature: (lo, hi)}) meaning lo < x <= hi on each listed feature."""
        out = []

        def walk(node_id: int, box: dict[str, tuple[float, float]]):
            n = self.nodes[node_id]
            if n["feature"] is None:
                out.append((float(n["p1"]), dict(box)))
                return
            f, t = n["feature"], float(n["threshold"])
            lo, hi = box.get(f, (-np.inf, np.inf))
            walk(n["left_id"], {**box, f: (lo, min(hi, t))})
            walk(n["right_id"], {**box, f: (max(lo, t), hi)})

        walk(0, {})
        return out

    def predict_numpy(self, x: np.ndarray, index: dict[str, int]) -> np.ndarray:
        """Leaf p1 for each row of an (n, d) matrix.

        The answers of all inner nodes make up a number, and a table gives the leaf of each number. In a
        tree too large for that, each node picks between its sides for all rows at once.
        """
        inner = [i for i, n in self.nodes.items() if n["feature"] in index]

        def leaves(is_low: Callable[[int], np.ndarray], node_id: int) -> np.ndarray | float:
            n = self.nodes[node_id]
            if n["feature"] not in index:
                return np.nan if n["p1"] is None else float(n["p1"])
            return np.where(is_low(node_id), leaves(is_low, n["left_id"]), leaves(is_low, n["right_id"]))

        def answer(node_id: int) -> np.ndarray:
            return x[:, index[self.nodes[node_id]["feature"]]] <= self.nodes[node_id]["threshold"]

        if len(inner) > MOST_ANSWERS or len(x) < 2 ** len(inner):
            return np.broadcast_to(leaves(answer, min(self.nodes)), len(x))
        table = self.tables.get(tuple(index))
        if table is None:
            numbers = np.arange(2 ** len(inner))
            of_number = leaves(lambda i: numbers >> inner.index(i) & 1 == 1, min(self.nodes))
            table = self.tables[tuple(index)] = np.array(np.broadcast_to(of_number, len(numbers)))
        found = np.zeros(len(x), dtype=np.uint16)
        for bit, node_id in enumerate(inner):
            found += answer(node_id) * np.uint16(1 << bit)
        return table.take(found)


@dataclass
class SavedModel:
    """A linear model (on scaled values) or a tree ensemble (on unscaled values)."""

    name: str
    preprocessor: Preprocessor
    kind: str  # "linear" or "tree"
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    trees: list[Tree] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.preprocessor.features

    def log_odds(self, src: Callable[[str], Column] = F.col) -> Column:
        out = F.lit(self.intercept)
        for f in self.features:
            w = self.weights.get(f, 0.0)
            if w != 0.0:
                out = out + F.lit(w) * self.preprocessor.scaled_value(f, src)
        return out

    def p1(self, src: Callable[[str], Column] = F.col) -> Column:
        """Class-1 probability from raw feature columns given by ``src``."""
        if self.kind == "linear":
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.log_odds(src)))
        prepared = {f: self.preprocessor.value(f, src) for f in self.features}
        total = None
        for t in self.trees:
            e = t.expr(lambda f: prepared[f])
            total = e if total is None else total + e
        return total / F.lit(float(len(self.trees)))

    def p1_prepared(self, src: Callable[[str], Column] = F.col) -> Column:
        """Class-1 probability from already prepared (filled, unscaled) feature columns."""
        if self.kind == "linear":
            z = F.lit(self.intercept)
            for f in self.features:
                w = self.weights.get(f, 0.0)
                if w != 0.0:
                    z = z + F.lit(w) * (src(f) - F.lit(self.preprocessor.center[f])) / F.lit(self.preprocessor.scale[f])
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        total = None
        for t in self.trees:
            e = t.expr(src)
            total = e if total is None else total + e
        return total / F.lit(float(len(self.trees)))

    def used_features(self) -> set[str]:
        if self.kind == "linear":
            return {f for f, w in self.weights.items() if w != 0.0}
        return set().union(*[t.features() for t in self.trees])

    def predict_numpy(self, x: np.ndarray) -> np.ndarray:
        """p1 for an (n, d) matrix of prepared, unscaled values in feature order."""
        if self.kind == "linear":
            w = np.array([self.weights.get(f, 0.0) for f in self.features])
            z = self.intercept + self.preprocessor.apply_numpy(x) @ w
            return 1.0 / (1.0 + np.exp(-z))
        index = {f: i for i, f in enumerate(self.features)}
        return np.mean([t.predict_numpy(x, index) for t in self.trees], axis=0)

    def cells(self, x: np.ndarray) -> np.ndarray:
        """What the model can tell of each value: for trees, how many of its feature's thresholds lie below it."""
        if self.kind == "linear":
            return x
        cuts: dict[str, set[float]] = {f: set() for f in self.features}
        for tree in self.trees:
            for n in tree.nodes.values():
                if n["feature"] is not None:
                    cuts[n["feature"]].add(float(n["threshold"]))
        return np.column_stack([np.searchsorted(sorted(cuts[f]), x[:, i]) for i, f in enumerate(self.features)])


def load_saved_model(spark: SparkSession, data_dir: str, name: str) -> SavedModel:
    """Read one model and its preprocessor from the model tables; an unknown name is an error."""
    terms = read_table(spark, data_dir, "model_terms").where(F.col("model_name") == name).collect()
    nodes = read_table(spark, data_dir, "model_nodes").where(F.col("model_name") == name).collect()
    if not terms and not nodes:
        raise ValueError(f"unknown model {name!r}")
    pre_name = (terms or nodes)[0]["preprocessor"]
    pre = load_preprocessor(read_table(spark, data_dir, "preprocessors"), pre_name)
    if terms:
        weights = {r["term"]: float(r["weight"]) for r in terms if r["term"] != "intercept"}
        intercept = sum(float(r["weight"]) for r in terms if r["term"] == "intercept")
        return SavedModel(name, pre, "linear", intercept=intercept, weights=weights)
    trees: dict[int, dict[int, dict]] = {}
    for r in nodes:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    return SavedModel(name, pre, "tree", trees=[Tree(trees[t]) for t in sorted(trees)])


def tree_model_from_nodes(name: str, pre: Preprocessor, nodes: Sequence[dict]) -> SavedModel:
    """A tree ensemble from node rows in the model_nodes layout."""
    trees: dict[int, dict[int, dict]] = {}
    for r in nodes:
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = dict(r)
    return SavedModel(name, pre, "tree", trees=[Tree(trees[t]) for t in sorted(trees)])


def prediction_from_p1(p1: Column) -> Column:
    """1 when p1 rounded to 9 decimals exceeds 0.5, else 0."""
    return F.when(F.round(p1, 9) > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).cast("int")


def score_raw(df: DataFrame, models: Sequence[SavedModel], keep: Sequence[str]) -> DataFrame:
    """(model, keep..., p0, p1) for every row and model, from raw feature columns.

    All models are evaluated in one projection of the input and then unpivoted, so
    the input is read once however many models are scored.
    """
    wide = df.select(*keep, *[m.p1().alias(f"_p1_{i}") for i, m in enumerate(models)])
    stacked = ", ".join(f"'{m.name}', `_p1_{i}`" for i, m in enumerate(models))
    long = wide.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(models)}, {stacked}) as (model, p1)")
    return long.select("model", *keep, (F.lit(1.0) - F.col("p1")).alias("p0"), "p1")
