from __future__ import annotations

from collections import Counter

import numpy as np

from churnlens.llm.sharding import communication_matrix, draw_large, shuffle_into_shards


def test_counts_fit_parts_and_shards():
    parts, shards = np.array([5, 0, 17, 3, 8]), np.array([11, 11, 11])
    for seed in range(50):
        matrix = communication_matrix(parts, shards, np.random.default_rng(seed))
        assert (matrix >= 0).all()
        assert matrix.sum(axis=1).tolist() == parts.tolist()
        assert matrix.sum(axis=0).tolist() == shards.tolist()


def test_large_draws_follow_the_hypergeometric_distribution():
    rng = np.random.default_rng(7)
    for good, bad, taken in ((40, 60, 30), (3, 500, 250), (5, 4, 7), (7, 0, 3)):
        own = np.array([draw_large(rng, good, bad, taken) for _ in range(6000)])
        numpy = np.random.default_rng(8).hypergeometric(good, bad, taken, 6000)
        assert own.min() >= max(0, taken - bad) and own.max() <= min(good, taken)
        assert abs(own.mean() - numpy.mean()) < 0.15 and abs(own.std() - numpy.std()) < 0.15
    huge = draw_large(rng, 20_000_000_000, 30_000_000_000, 25_000_000_000)
    assert abs(huge - 10_000_000_000) < 1_000_000


def test_every_document_gets_one_slot(odd_docs):
    twice = odd_docs.union(odd_docs).withColumnRenamed("start", "slot")
    rows = shuffle_into_shards(twice, 5).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in twice.collect())
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(5)]
    assert [len(s) for s in slots] == [4, 3, 3, 3, 3]
    assert all(s == list(range(len(s))) for s in slots)


def test_rows_land_in_every_shard_alike(spark):
    docs = spark.range(0, 40, 1, 4).selectExpr("id AS doc_id", "'x' AS text")
    first = Counter()
    for seed in range(12):
        placed = shuffle_into_shards(docs, 2, seed).where("shard = 0").collect()
        assert len(placed) == 20
        first.update(r["doc_id"] for r in placed)
    # Each row is in shard 0 in about half of the runs; rows of one part don't stay together.
    assert max(first.values()) <= 11 and sum(first.values()) == 240


def test_no_documents(no_docs):
    assert shuffle_into_shards(no_docs, 3).count() == 0
