"""Scoring with tree ensembles held as flat arrays.

All nodes of all trees lie in a few arrays, and a batch of rows walks down every
tree at once, one level at a time. Cost grows with the length of the rows' ways, not
with the size of generated code, so ensembles of hundreds of trees score as
smoothly as small ones.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arith import nan_to_null, sigmoid
from churnlens.operators.trees import Step, Tree, resolve

#: Row and tree pairs that walk at once: their arrays stay in the processor's cache.
_PAIRS = 1 << 15

#: Ways out of a split.
_LEFT, _RIGHT, _NULL = range(3)


class FlatForest:
    """An ensemble over ``features``, read from node tables by the rules of ``trees.resolve``.

    Where a node has no usable test, or none for a NULL, both its children count
    by their share of cover: each becomes a tree of its own that only rows on the
    way to it enter. With ``skip_gaps``, a row that meets a missing child, test or
    leaf value gets NaN instead.
    """

    def __init__(self, trees: Sequence[Tree], features: Sequence[str], skip_gaps: bool = False):
        self.features = list(features)
        self._index = {f: i for i, f in enumerate(self.features)}
        self._nodes: list[tuple[int, float, int, int, int, float]] = []  # feature, threshold, left, right, on NULL, value
        roots: list[tuple[int, int]] = []  # depth, node
        for tree in trees:
            todo = [(tree.weight, (), 0)] if 0 in tree.nodes else []
            while todo:
                weight, way, start = todo.pop()
                roots.append(self._add_whole(tree, 0) if skip_gaps else self._add(tree, weight, way, start, todo))
        # Deepest trees first: on each level, those still walking are the first columns.
        roots.sort(reverse=True)
        self.depths = np.array([d for d, _ in roots], np.int64)
        self.roots = np.array([r for _, r in roots], np.int64)
        kinds = (np.int64, np.float64, np.int64, np.int64, np.int64, np.float64)
        columns = list(zip(*self._nodes, strict=True)) or [()] * 6
        self.feature, self.threshold, self.left, self.right, self.on_null, self.value = (
            np.array(c, k) for c, k in zip(columns, kinds, strict=True)
        )
        del self._nodes, self._index

    def _leaf(self, value: float) -> int:
        at = len(self._nodes)
        # A leaf leads to itself whatever the row holds.
        self._nodes.append((0, np.inf, at, at, at, value))
        return at

    def _split(self, step: Step, left: int, right: int, on_null: int) -> int:
        if step.missing_left is not None:
            on_null = left if step.missing_left else right
        self._nodes.append((self._index[step.feature], step.threshold, left, right, on_null, 0.0))
        return len(self._nodes) - 1

    def _add_whole(self, tree: Tree, node_id: int | None, depth: int = 0) -> tuple[int, int]:
        """Add a subtree in which every gap is a leaf of NaN; returns depth and root."""
        node = tree.nodes.get(node_id)
        if depth > len(tree.nodes):
            raise ValueError(f"tree {tree.tree_id} has a cycle at node {node_id}")
        if node is not None and node.leaf_value is not None:
            return 0, self._leaf(tree.weight * node.leaf_value)
        if node is None or node.feature not in self._index or node.threshold is None:
            return 0, self._leaf(np.nan)
        (a, left), (b, right) = (self._add_whole(tree, c, depth + 1) for c in (node.left, node.right))
        step = Step("split", feature=node.feature, threshold=node.threshold, missing_left=bool(node.missing_left))
        return 1 + max(a, b), self._split(step, left, right, right)

    def _add(self, tree: Tree, weight: float, way: tuple, start: int, todo: list) -> tuple[int, int]:
        """Add the subtree at ``start`` behind the splits on the ``way`` to it; returns depth and root."""
        known = set(self.features)

        def add(node: int, passed: tuple, depth: int = 0) -> tuple[int, int]:
            if depth > len(tree.nodes):
                raise ValueError(f"tree {tree.tree_id} has a cycle at node {node}")
            step = resolve(tree, node, known)
            if step.kind == "pass":
                return add(step.children[0], passed, depth + 1)
            if step.kind == "leaf":
                return 0, self._leaf(weight * step.value)
            if step.kind == "mix" or step.missing_left is None:
                entered = passed if step.kind == "mix" else (*passed, (step, _NULL))
                todo.extend((weight * share, entered, child) for child, share in zip(step.children, step.weights, strict=True))
            if step.kind == "mix":
                return 0, self._leaf(0.0)
            (a, left), (b, right) = (add(c, (*passed, (step, i)), depth + 1) for i, c in enumerate(step.children))
            return 1 + max(a, b), self._split(step, left, right, self._leaf(0.0))

        depth, root = add(start, way)
        for step, side in reversed(way):
            off = self._leaf(0.0)
            depth, root = depth + 1, self._split(step, *(root if i == side else off for i in (_LEFT, _RIGHT, _NULL)))
        return depth, root

    def margins(self, values: np.ndarray) -> np.ndarray:
        """Sum of the leaves that each row reaches; ``values`` is rows x features with NaN for NULL."""
        out = np.zeros(len(values))
        step = max(1, _PAIRS // max(len(self.roots), 1))
        gaps = np.isnan(values).any()
        for begin in range(0, len(values) if len(self.roots) else 0, step):
            rows = np.ascontiguousarray(values[begin : begin + step])
            cells, width = rows.ravel(), rows.shape[1]
            node = np.tile(self.roots, len(rows))
            # Pairs that have reached a leaf drop out, so each pair costs as many steps as its own way is long.
            walking, at = np.arange(len(node)), node
            first = np.repeat(np.arange(len(rows)) * width, len(self.roots))
            while len(walking):
                x = cells[first + self.feature[at]]
                onward = np.where(x <= self.threshold[at], self.left[at], self.right[at])
                if gaps:
                    onward = np.where(np.isnan(x), self.on_null[at], onward)
                node[walking] = onward
                still = np.flatnonzero(self.left[onward] != onward)
                walking, at, first = walking[still], onward[still], first[still]
            out[begin : begin + step] = self.value[node].reshape(len(rows), -1).sum(axis=1)
        return out


def score_with_trees(users: DataFrame, trees: Sequence[Tree], key: str = "user_id", skip_gaps: bool = False) -> DataFrame:
    """``key``, ``margin`` and ``churn_proba`` of every row of ``users``.

    Gaps in the model are averaged over, or give NULL with ``skip_gaps``.
    """
    tested = {n.feature for t in trees for n in t.nodes.values() if n.feature is not None}
    features = [c for c in users.columns if c in tested]
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    forest = users.sparkSession.sparkContext.broadcast(FlatForest(trees, features, skip_gaps))
    kind = users.schema[key].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False).astype(np.float64) for i in range(1, batch.num_columns)]
            values = np.column_stack(columns) if columns else np.zeros((batch.num_rows, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.value.margins(values))], names=[key, "margin"])

    inputs = users.select(key, *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])
    margins = inputs.mapInArrow(walk, f"`{key}` {kind}, margin double").withColumn("margin", nan_to_null(F.col("margin")))
    return margins.withColumn("churn_proba", sigmoid(F.col("margin")))
