"""Models and fingerprints against plain versions that follow their definitions step by step."""

from __future__ import annotations

import functools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.llm import fingerprints, language_model, quality

DEPTH = language_model.DEPTH


def decisions(text: str):
    """Context, bits decided before and the bit itself, for every bit of a text."""
    data = b"\n" * DEPTH + " ".join(text.lower().split()).encode() + b"\n"
    for at in range(DEPTH, len(data)):
        bits = f"{data[at]:08b}"
        for i in range(8):
            yield data[at - DEPTH : at], bits[:i], int(bits[i])


def plain_scores(learned: list[str], texts: list[str]) -> list[float]:
    """log10 probability of each text, from a tree of contexts that is weighted by recursion."""
    counts = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for text in learned:
        for context, before, bit in decisions(text):
            for depth in range(DEPTH + 1):
                own = context[DEPTH - depth :]
                counts[own, before][bit] += 1
                if depth < DEPTH:
                    longer[own, before].add(context[DEPTH - depth - 1 :])

    def estimate(node) -> float:
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(node) -> float:
        if len(node[0]) == DEPTH:
            return estimate(node)
        below = sum(weighted((context, node[1])) for context in longer[node])
        return np.logaddexp(estimate(node), below) - math.log(2)

    def chance(context: bytes, before: str, bit: int, depth: int = 0) -> float:
        node = context[DEPTH - depth :], before
        own = (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
        if depth == DEPTH:
            return own
        share = math.exp(estimate(node) - math.log(2) - weighted(node))
        return share * own + (1 - share) * chance(context, before, bit, depth + 1)

    return [sum(math.log10(chance(*step)) for step in decisions(text)) for text in texts]


def test_context_tree_equals_a_recursive_one(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choice("aab cd") for _ in range(pick.randrange(60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, i < 25) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    found = {r["doc_id"]: r["score"] for r in language_model.score_documents(docs).collect()}
    assert [found[i] for i in range(40)] == pytest.approx(plain_scores(texts[:25], texts), rel=1e-5)


@pytest.mark.parametrize("n_words", [1, 5, 9, 300])
def test_kept_hashes_equal_those_of_plain_windows(spark, n_words):
    pick = random.Random(n_words)
    words = [pick.choice(["sun", "moon", "star"]) for _ in range(n_words)]
    following = Window.orderBy("i")
    hashes = (
        spark.createDataFrame(list(enumerate(words)), "i int, w string")
        .withColumn("h", F.xxhash64("w"))
        .withColumn("h", F.xxhash64("h", F.lead("h", 1).over(following)))
        .withColumn("h", F.xxhash64("h", F.lead("h", 2).over(following)))
        .orderBy("i")
    )
    runs = [r["h"] >> fingerprints.POSITION_BITS for r in hashes.collect()]
    expected = set()
    for begin in range(max(len(runs) - fingerprints.WINDOW + 1, 1)):
        window = range(begin, min(begin + fingerprints.WINDOW, len(runs)))
        at = min(window, key=lambda i: (runs[i], -i))
        expected.add((at, runs[at]))
    printed = fingerprints.with_prints(spark.createDataFrame([(" ".join(words),)], "text string"), "text", "p")
    row = printed.select(fingerprints.print_positions("p").alias("at"), fingerprints.print_hashes("p").alias("h")).first()
    assert set(row["at"]) == {at for at, _ in expected}
    assert set(row["h"]) == {h for _, h in expected}


def test_quality_trees_equal_a_plain_walk_and_search():
    pick = np.random.default_rng(3)
    rows = pick.integers(0, 12, (400, 3)).astype(float)
    labels = ((rows[:, 1] > 6) ^ (pick.random(400) < 0.1)).astype(float)

    # One split: no other cut lowers the loss more.
    stump = quality.fit_trees(rows, labels, trees=1, depth=1)
    p = (labels.sum() + 0.5) / 401

    def gain(feature: int, cut: float) -> float:
        sides = [rows[:, feature] <= cut, rows[:, feature] > cut]
        return sum((labels[s] - p).sum() ** 2 / (s.sum() * p * (1 - p) + 1) for s in sides)

    best = max(gain(f, c) for f in range(3) for c in range(11))
    assert gain(stump.feature[0, 0], stump.threshold[0, 0]) == pytest.approx(best)

    trees = quality.fit_trees(rows, labels, trees=12, depth=3)

    def walk(row) -> float:
        margin = trees.base
        for feature, threshold, leaf in zip(trees.feature, trees.threshold, trees.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (1 if row[feature[node]] <= threshold[node] else 2)
            margin += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-margin))

    assert trees.score(rows).tolist() == pytest.approx([walk(row) for row in rows])
