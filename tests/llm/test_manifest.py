from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import manifest as M


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[list[str]]]:
    """Root and the siblings of every leaf, from whole levels."""
    proofs, at = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for leaf, i in enumerate(at):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            proofs[leaf] += run[: i % 8] + run[i % 8 + 1 :]
        level = [digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5])
def test_places_are_all_taken_once(levels):
    found = np.concatenate([M.place(levels, d, np.arange(8**d)) for d in range(levels)])
    assert sorted(found.tolist()) == list(range(M.nodes_of(levels)))


def test_subtrees_lie_together():
    # The 64 subtrees below half the height each fill one stretch.
    leaves = M.place(5, 4, np.arange(8**4)).reshape(64, 64)
    assert (leaves.max(axis=1) - leaves.min(axis=1) < M.nodes_of(3)).all()


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "de": 70, "é": 8, "a": 2, "b": 3, "c": 1, "d": 1, "f": 8}])
def test_manifest_equals_plain_hashing(spark, sizes):
    rows = [(i, lang, digest(f"{lang}{i}")) for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, digest string").repartition(3)
    leaves = leaves.withColumn("claimed", F.when(F.col("doc_id") == 2, F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest")))
    trees = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        trees[lang] = plain_tree([d for i, own, d in sorted(r for r in rows if r[1] == lang)])
    root, above = plain_tree([t[0] for t in trees.values()])
    expected = {}
    for (subroot, proofs), top in zip(trees.values(), above, strict=True):
        for own in proofs:
            expected[digest("".join(own + top))] = expected.get(digest("".join(own + top)), 0) + 1
    found = M.prove(M.build_manifest(leaves, height=1), "claimed").collect()
    assert len(found) == len(rows) and {r["root"] for r in found} == {root}
    counts: dict = {}
    for r in found:
        counts[r["proof_sha256"]] = counts.get(r["proof_sha256"], 0) + 1
        assert r["verified"] == (r["doc_id"] != 2) == (r["folded_root"] == root)
    assert counts == expected
    by_leaf = {d: trees[lang][0] for _, lang, d in rows}
    assert all(r["subroot"] == by_leaf[r["leaf"]] for r in found)


def test_odd_rows(odd_docs, no_docs):
    def leaves(docs):
        return docs.select("doc_id", "lang", M.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("digest"))

    found = M.prove(M.build_manifest(leaves(odd_docs.union(odd_docs))), "digest").collect()
    assert len(found) == 16 and all(r["verified"] for r in found)
    assert {r["leaf"] for r in found if r["doc_id"] == 3} == {digest("1:3--1:7-")}
    assert M.build_manifest(leaves(no_docs)).root is None
    assert M.prove(M.build_manifest(leaves(no_docs)), "digest").count() == 0
