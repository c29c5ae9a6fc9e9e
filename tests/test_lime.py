"""Quartile bins, perturbed neighbourhoods, ridge surrogates and drift, checked by brute force."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from screenlens.operators.saved_models import Tree


def numpy_quantile(v: np.ndarray, p: float) -> float:
    v = np.sort(v)
    h = p * (len(v) - 1)
    i = math.floor(h)
    return v[i] + (h - i) * (v[min(i + 1, len(v) - 1)] - v[i])


def brute_stability(values: pd.DataFrame, bins: pd.DataFrame, floor: float) -> dict:
    out = {}
    for (day, feature), g in values.dropna(subset=["value"]).groupby(["day", "feature"]):
        fb = bins[bins.feature == feature].sort_values("bin")
        cuts = fb[fb.bin > 0].lower.to_numpy()
        idx = np.array([int((cuts < v).sum()) for v in g.value])
        terms = []
        for b, freq in zip(fb.bin, fb.freq):
            a = max((idx == b).sum() / len(idx), floor)
            e = max(freq, floor)
            terms.append((a - e) * math.log(a / e))
        top = max(range(len(terms)), key=lambda i: (terms[i], -i))
        out[(day, feature)] = (len(idx), sum(terms), int(fb.bin.iloc[top]))
    return out


def test_leaves_from_the_table_are_those_of_the_tree():
    leaf = {"feature": None, "threshold": None, "left_id": None, "right_id": None}
    tree = Tree({
        0: {"feature": "b", "threshold": 0.5, "left_id": 1, "right_id": 2, "p1": None},
        1: {**leaf, "p1": 0.1},
        2: {"feature": "a", "threshold": 0.3, "left_id": 3, "right_id": 4, "p1": None},
        3: {**leaf, "p1": 0.2},
        4: {**leaf, "p1": 0.9},
    })
    x = np.array([[a, b] for a in (0.0, 0.3, 0.4) for b in (0.5, 0.6)])
    assert tree.predict_numpy(x, {"a": 0, "b": 1}).tolist() == [0.1, 0.2, 0.1, 0.2, 0.1, 0.9]
    assert [tree.predict_numpy(row[None], {"a": 0, "b": 1})[0] for row in x] == [0.1, 0.2, 0.1, 0.2, 0.1, 0.9]
