"""Quality of documents from gradient-boosted trees over text statistics.

Statistics are binned once; every tree level adds up gradients per bin and
splits where the loss falls most. Fitted trees are kept as flat arrays, which a
batch of documents walks down together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import held_out_fold, read_table, text_slices, whole_text
from churnlens.llm.toxicity import sample_labels

_CLASSES = ("lower", "upper", "digit", "blank", "line", "sentence", "mark", "other")


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 7, np.uint8)
    for number, members in enumerate(
        [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r\x0b\x0c", b".,;:?'\""]
    ):
        classes[list(members)] = number
    classes[[b for b in range(33, 127) if classes[b] == 7]] = 6
    return classes


_BYTE_CLASS = _byte_classes()

#: Statistics that the trees see, in this order.
STATISTICS = (
    "log_bytes", "log_words", "word_length", "distinct_words", "repeated_words", "longest_word",
    *(f"share_{c}" for c in _CLASSES),
)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of ``STATISTICS`` per text, all finite, zeros for an empty text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)) * len(_CLASSES), lengths)
    kinds = _BYTE_CLASS[np.frombuffer(b"".join(texts), np.uint8)]
    shares = np.bincount(owner + kinds, minlength=len(texts) * len(_CLASSES)).reshape(len(texts), -1)
    words = [t.split() for t in texts]
    n_words = np.fromiter(map(len, words), np.int64, len(texts))
    per_word = np.maximum(n_words, 1)
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(texts))
    repeated = np.fromiter((sum(map(eq, w, w[1:])) for w in words), np.int64, len(texts))
    longest = np.fromiter((max(map(len, w), default=0) for w in words), np.int64, len(texts))
    return np.column_stack(
        [
            np.log1p(lengths), np.log1p(n_words), lengths / per_word, distinct / per_word, repeated / per_word,
            np.log1p(longest), shares / np.maximum(lengths, 1)[:, None],
        ]
    )


@dataclass
class Trees:
    """Complete binary trees of one depth: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    depth: int
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # rows at or below it go left
    leaf: np.ndarray  # tree x leaf

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1."""
        margin = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.2, ridge: float = 1.0
) -> Trees:
    """Boost ``trees`` histogram trees on the logistic loss."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**depth - 1, 2**depth
    out = Trees(base, depth, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if not n:
        return out
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.column_stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)])
    # The cell of every value in a table of node x feature x bin.
    cell = binned + np.arange(width) * bins
    margin = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (
                np.bincount(at, np.repeat(x, width), count * width * bins).reshape(count, width, bins)
                for x in (gradient, curvature)
            )
            left_g, left_h = g.cumsum(axis=2), h.cumsum(axis=2)
            all_g, all_h = left_g[:, :1, -1:], left_h[:, :1, -1:]
            right_g, right_h = all_g - left_g, all_h - left_h
            gain = left_g**2 / (left_h + ridge) + right_g**2 / (right_h + ridge) - all_g**2 / (all_h + ridge)
            for f, c in enumerate(cuts):
                gain[:, f, len(c) :] = -1.0  # no cut beyond the last one
            best = gain.reshape(count, -1).argmax(axis=1)
            worth = gain.reshape(count, -1)[np.arange(count), best] > 1e-6
            for i in np.flatnonzero(worth):
                f, b = divmod(int(best[i]), bins)
                out.feature[t, first + i], out.threshold[t, first + i] = f, cuts[f][b]
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.leaf[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, curvature, leaves) + ridge)
        margin += out.leaf[t][leaf]
    return out


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``statistics`` (array of doubles) for every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))],
                names=["doc_id", "statistics"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        measure, "doc_id long, statistics array<double>"
    )


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 5000) -> Trees:
    """Learn from at most ``per_class`` labelled documents of each class, picked by a hash of the id."""
    picked = sample_labels(labels, "quality", per_class)
    chosen = docs.join(F.broadcast(picked.select("doc_id")), "doc_id", "left_semi")
    table = document_statistics(chosen).join(F.broadcast(picked), "doc_id").orderBy("doc_id").toPandas()
    rows = np.array(table["statistics"].tolist(), float).reshape(len(table), len(STATISTICS))
    return fit_trees(rows, table["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document.

    A NULL text is scored as an empty one; rows with equal ids are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(trees.score(text_statistics(texts)))], names=["doc_id", "score"]
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")).mapInArrow(
        score, "doc_id long, score double"
    )


def keep_good_documents(docs: DataFrame, trees: Trees, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield rows.filter(pa.array(trees.score(text_statistics(texts)) >= least))

    return docs.mapInArrow(keep, docs.schema)


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out_fold("doc_id", 0))
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id",
        held_out_fold("doc_id", 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
