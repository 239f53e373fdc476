"""Both similarity joins against comparing every pair."""

from __future__ import annotations

import random

import numpy as np
import pytest

from churnlens.llm.near_texts import drop_near_copies, near_text_components, shingle_sets
from churnlens.llm.near_vectors import near_vector_components


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_text_components_match_all_pairs(spark, odd_docs, words, percent):
    pick = random.Random(3)
    texts = {r["doc_id"]: r["text"] for r in odd_docs.select("doc_id", "text").collect()}
    for _ in range(12):  # families of texts with a few words changed
        base = [f"w{pick.randrange(60)}" for _ in range(pick.choice([9, 10, 30, 200]))]
        for _ in range(10):
            own = list(base)
            for _ in range(pick.randrange(1 + len(own) // 25)):
                own[pick.randrange(len(own))] = "new"
            texts[len(texts)] = " ".join(own[: len(own) - pick.randrange(2)])
    sets = {i: shingles(t, words) for i, t in texts.items()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_text_components(docs, words, percent).collect()
    expected = components(list(texts), links)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), expected[i]) for i in texts
    }


@pytest.mark.parametrize("text", [b"", b"one", b"two words", b"only three words", b"these are four words"])
def test_short_text_alone_has_one_shingle(text):
    alone = shingle_sets([text], 5)[0]
    assert len(alone) == bool(text)
    assert np.array_equal(alone, shingle_sets([b"a longer text of seven words here", text], 5)[1])


def test_near_copies_leave_one_row(odd_docs, no_docs):
    left = drop_near_copies(odd_docs.union(odd_docs))
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [0, 2, 3, 4, 5, 6, 7]
    assert near_text_components(no_docs).count() == 0


def test_vectors_of_each_length_are_compared(spark):
    short, long = [1.0, 2.0], [1.0, 2.0, 0.0]
    rows = [(0, short), (1, long), (2, [2.0, 4.1]), (3, long), (4, [9.0]), (5, [0.0, 1.0, 0.0]), (6, short)]
    found = near_vector_components(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {tuple(r) for r in found} == {(0, 2, 0), (1, 1, 1), (2, 2, 0), (3, 1, 1), (4, 0, 4), (5, 0, 5), (6, 2, 0)}


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(20, 12))
    rows = (centres[draw.integers(0, 20, 300)] + draw.normal(size=(300, 12)) * 0.22).astype(np.float32)
    rows[7] = rows[8] = rows[9]
    vectors = [(i, [float(x) for x in r], 1) for i, r in enumerate(rows)]
    odd = [None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0], []]
    vectors += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = components(range(300), [tuple(map(int, p)) for p in np.argwhere(near)])
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vector_components(table, block=50, leading=4).collect()}
    assert near.sum() > 300
    assert found == {i: (int(near[i].sum()), expected[i]) for i in range(300)} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert near_vector_components(table.limit(0)).count() == 0
