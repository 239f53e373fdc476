"""Stored boosted-tree models: node tables and how their nodes are read.

The model table (one row per tree node) has a fixed, small size that does
not grow with the data, so it is read once on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    node_id: int
    left: int | None
    right: int | None
    feature: str | None
    threshold: float | None
    missing_left: bool | None
    leaf_value: float | None
    cover: float
    gain: float | None

    @property
    def is_leaf(self) -> bool:
        return self.left is None or self.right is None


@dataclass(frozen=True)
class Tree:
    tree_id: int
    weight: float
    nodes: dict[int, Node]


@dataclass(frozen=True)
class Step:
    """A node as scoring sees it.

    kind is 'leaf' (value), 'pass' (one usable child), 'split' (feature,
    threshold, missing direction: True, False or None for "unknown") or
    'mix' (no usable test: both children averaged by cover). ``weights`` are
    the children's cover shares.
    """

    kind: str
    value: float = 0.0
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    children: tuple[int, ...] = ()
    weights: tuple[float, ...] = ()


def resolve(tree: Tree, node_id: int, features: set[str] | None = None) -> Step:
    """Normalise a node, tolerating incomplete rows of a stored model.

    A node without usable children is a leaf (a missing value counts 0); a
    node with one usable child passes rows to it; a node whose test is
    incomplete, or tests a feature the input lacks, averages its children
    by cover, exactly as an unknown feature is treated in expectations.
    """
    node = tree.nodes[node_id]
    kids = [c for c in (node.left, node.right) if c is not None and c in tree.nodes and c != node_id]
    if not kids:
        return Step("leaf", value=float(node.leaf_value or 0.0))
    if len(kids) == 1 or node.left == node.right:
        return Step("pass", children=(kids[0],), weights=(1.0,))
    covers = [max(tree.nodes[c].cover, 0.0) for c in kids]
    total = sum(covers)
    weights = tuple(c / total for c in covers) if total > 0 else (0.5, 0.5)
    usable = node.feature is not None and node.threshold is not None and (
        features is None or node.feature in features
    )
    if not usable:
        return Step("mix", children=tuple(kids), weights=weights)
    return Step(
        "split",
        feature=node.feature,
        threshold=node.threshold,
        missing_left=node.missing_left,
        children=tuple(kids),
        weights=weights,
    )


#: Layout of a stored model: one row per node.
NODE_SCHEMA = (
    "tree_id int, node_id int, left_child int, right_child int, feature string, threshold double, "
    "missing_go_left boolean, leaf_value double, cover double, gain double, tree_weight double"
)


def node_rows(trees: list[Tree]) -> list[tuple]:
    """Rows of the stored layout."""
    return [
        (t.tree_id, n.node_id, n.left, n.right, n.feature, n.threshold, n.missing_left, n.leaf_value, n.cover, n.gain, t.weight)
        for t in trees
        for n in t.nodes.values()
    ]


def load_trees(tree_table: DataFrame) -> list[Tree]:
    """Read a node table (tree_id, node_id, left_child, right_child, feature,
    threshold, missing_go_left, leaf_value, cover, gain, tree_weight).

    The table is a model of fixed size, so collecting it is bounded.
    """
    rows = tree_table.dropDuplicates(["tree_id", "node_id"]).collect()
    by_tree: dict[int, dict[int, Node]] = {}
    weights: dict[int, float] = {}
    for r in rows:
        node = Node(
            node_id=int(r["node_id"]),
            left=None if r["left_child"] is None else int(r["left_child"]),
            right=None if r["right_child"] is None else int(r["right_child"]),
            feature=r["feature"],
            threshold=None if r["threshold"] is None else float(r["threshold"]),
            missing_left=bool(r["missing_go_left"]),  # an unknown direction means right
            leaf_value=None if r["leaf_value"] is None else float(r["leaf_value"]),
            cover=float(r["cover"]),
            gain=None if r["gain"] is None else float(r["gain"]),
        )
        by_tree.setdefault(int(r["tree_id"]), {})[node.node_id] = node
        weights[int(r["tree_id"])] = float(r["tree_weight"])
    return [Tree(t, weights[t], by_tree[t]) for t in sorted(by_tree)]


def split_gain_importances(tree_table: DataFrame, features: DataFrame) -> DataFrame:
    """feature, importance, rank: mean split gain per feature, normalised.

    ``features`` has one column ``feature`` listing every model feature;
    features never split on get 0. Ranks go by importance descending, then
    feature name. The windows run over the model's feature list, a fixed
    small table.
    """
    nodes = tree_table.dropDuplicates(["tree_id", "node_id"]).filter(F.col("left_child").isNotNull())
    mean_gain = nodes.groupBy("feature").agg(F.avg(F.coalesce("gain", F.lit(0.0))).alias("mean_gain"))
    joined = features.join(mean_gain, "feature", "left").na.fill(0.0, ["mean_gain"])
    total = F.sum("mean_gain").over(Window.partitionBy(F.lit(0)))
    scored = joined.select(
        "feature",
        F.when(total > 0, F.col("mean_gain") / total).otherwise(F.lit(0.0)).alias("importance"),
    )
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return scored.select("feature", "importance", F.row_number().over(w).cast("int").alias("rank"))
