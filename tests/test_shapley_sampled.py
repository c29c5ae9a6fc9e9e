"""Sampled black-box Shapley values against exact enumeration."""

from __future__ import annotations

import numpy as np
from screenlens.operators.saved_models import Tree


def model(x: np.ndarray) -> np.ndarray:
    """A made-up scorer with an interaction and a feature (index 3) it never reads."""
    z = 0.9 * x[:, 0] - 0.5 * x[:, 1] + 0.7 * x[:, 0] * x[:, 2] + np.where(x[:, 4] > 0.2, 0.6, -0.2)
    return 1 / (1 + np.exp(-z))


def test_a_tree_is_asked_for_whole_columns():
    # a made-up tree; counts how often it reads its input
    class Columns(np.ndarray):
        reads = 0

        def __getitem__(self, at):
            Columns.reads += 1
            return super().__getitem__(at)

    split = {"feature": "a", "threshold": 0.5, "left_id": 1, "right_id": 2, "p1": None}
    leaf = {"feature": None, "threshold": None, "left_id": None, "right_id": None}
    tree = Tree({0: split, 1: {**leaf, "p1": 0.25}, 2: {**leaf, "p1": 0.75}})
    x = np.array([[0.5, 9.0], [0.6, 9.0], [np.nan, 9.0]])
    assert tree.predict_numpy(x.view(Columns), {"a": 0, "b": 1}).tolist() == [0.25, 0.75, 0.75]
    assert Columns.reads == 1
