"""Boosted trees against a plain fit that tries every split on raw values."""

import math

import numpy as np
import pytest
from churnlens.operators.forest import score_with_trees
from churnlens.operators.trees import Node, Tree


def plain_fit(x, y, w, s):
    """Margins after all rounds, splitting the best leaf again and again."""

    def worth(g, h):
        return max(abs(g) - s.l1, 0) ** 2 / (h + s.l2)

    def best_split(rows, g, h, depth):
        found = (1e-9, None)
        if s.max_depth is not None and depth >= s.max_depth:
            return found
        for f in range(x.shape[1]):
            for cut in np.unique(x[rows, f])[:-1]:
                low, high = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(low), len(high)) < s.min_rows:
                    continue
                gain = worth(g[low].sum(), h[low].sum()) + worth(g[high].sum(), h[high].sum()) - worth(g[rows].sum(), h[rows].sum())
                if gain > found[0] + 1e-9:
                    found = (gain, (low, high))
        return found

    share = (w * y).sum() / w.sum()
    margin = np.full(len(y), math.log(share / (1 - share)))
    for _ in range(s.rounds):
        p = 1 / (1 + np.exp(-margin))
        g, h = w * (p - y), w * p * (1 - p)
        everyone = np.arange(len(y))
        leaves = [(*best_split(everyone, g, h, 0), everyone, 0)]
        while len(leaves) < (s.max_leaves or math.inf):
            at = max(range(len(leaves)), key=lambda i: leaves[i][0])
            _, halves, _, depth = leaves[at]
            if halves is None:
                break
            leaves[at : at + 1] = [(*best_split(half, g, h, depth + 1), half, depth + 1) for half in halves]
        for _, _, rows, _ in leaves:
            total = g[rows].sum()
            margin[rows] -= s.rate * np.sign(total) * max(abs(total) - s.l1, 0) / (h[rows].sum() + s.l2)
    return margin


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 9, 160), rng.normal(size=160).round(1) * 1e6, rng.integers(0, 2, 160)]).astype(float)
    y = (x[:, 0] + x[:, 1] / 1e6 + rng.normal(size=160) > 4).astype(float)
    w = np.where(y == 1, 1.7, 1.0)
    table = spark.createDataFrame(
        [(i, float(y[i]), float(w[i]), *map(float, x[i])) for i in range(160)], "pick long, label double, weight double, a double, b double, c double"
    )
    return x, y, w, table.repartition(3)


def test_incomplete_nodes_average_their_children(spark):
    """NULL features, unknown features and missing children, nested and not."""

    def leaf(i, v, cover=1.0):
        return Node(i, None, None, None, None, None, v, cover, None)

    nodes = [
        Node(0, 1, 2, "a", 1.0, True, None, 10.0, 1.0), Node(1, 3, 4, "gone", 1.0, True, None, 6.0, 1.0),
        Node(2, 5, 6, "b", 0.0, False, None, 4.0, 1.0), Node(3, 7, 8, "b", None, True, None, 2.0, 1.0),
        leaf(4, 1.5, 4.0), leaf(5, None), Node(6, 9, None, "a", 5.0, True, None, 3.0, 1.0),
        leaf(7, -3.0), leaf(8, 8.0, 3.0), leaf(9, 2.5),
    ]
    trees = [Tree(0, 1.0, {0: leaf(0, -0.5)}), Tree(1, 0.1, {n.node_id: n for n in nodes}), Tree(2, 0.5, {1: leaf(1, 9.0)})]
    users = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate([(0.0, 1.0), (1.0, None), (2.0, -1.0), (None, None), (3.0, None), (9.0, 0.5)])],
        "user_id long, a double, b double",
    )

    def reached(a, b):
        # Node 1 tests a column that users lack and node 3 none at all; shares follow cover.
        if a is None or a <= 1:
            return (2 * (-3.0 * 0.25 + 8.0 * 0.75) + 4 * 1.5) / 6
        return 0.0 if b is not None and b <= 0 else 2.5

    inputs = {r["user_id"]: reached(r["a"], r["b"]) for r in users.collect()}
    for row in score_with_trees(users, trees).collect():
        assert row["margin"] == pytest.approx(-0.5 + 0.1 * inputs[row["user_id"]], abs=1e-12)
