from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from churnlens.llm.spelling import count_words, group_variants, near_words


def one_edit(a: str, b: str) -> bool:
    """Plain check of one added, dropped or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def random_words(number: int) -> dict[str, int]:
    rng = random.Random(3)
    words = {"aaaaaaa": 500, "aaaaaaaa": 7, "aaaaaaab": 3, "straßeü": 90, "strasseü": 4, "straßeüü": 2}
    while len(words) < number:
        base = list(rng.choice(["abababab", "mississippi", "aabbccdd", "réelleté"]))
        for _ in range(rng.randrange(1, 3)):
            i = rng.randrange(len(base))
            base[i : i + rng.randrange(2)] = rng.choice(["", "a", "b", "é"])
        if len(base) >= 7:
            words["".join(base)] = rng.choice([2, 3, 25, 400])
    return words


def test_near_words_and_forms_equal_brute_force(spark):
    counts = random_words(300)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    near = {w: sorted(v for v in counts if one_edit(w, v)) for w in counts}
    found = near_words(words).collect()
    assert sorted((r["word"], r["near"], r["near_n"]) for r in found) == sorted((w, v, counts[v]) for w in counts for v in near[w])

    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v.encode()), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    for row in group_variants(words).collect():
        root = row["word"]
        while form[root]:
            root = form[root]
        assert tuple(row) == (row["word"], form[row["word"]], root, counts[row["word"]], len(near[row["word"]]), counts.get(form[row["word"]]))


def test_words_are_counted_with_planted_variants(spark):
    texts = ["Übersicht übersicht BERUHIGEN beruhigen", "the évènement×÷ is a-lexicon lexicons, lexicons", None, "", "short"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            digest = crc32(f"{doc_id}:{run}".encode())
            if digest % 31 == 0:
                at = digest % len(run)
                run = run[:at] + run[at + 1 :]
            if len(run) >= 7:
                expected[run] += 1
    assert {r["word"]: r["n"] for r in count_words(docs, misspell_every=31).collect()} == expected
    assert len(expected) > 6


def test_no_words(no_docs, odd_docs):
    assert group_variants(count_words(no_docs)).count() == 0
    assert count_words(odd_docs.where("doc_id IS NULL")).count() == 0
