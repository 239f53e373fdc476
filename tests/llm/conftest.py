from __future__ import annotations

import pytest

#: Made-up documents with the odd cases that every operator must take.
ODD_TEXTS = [
    "The quick brown fox jumps over the lazy dog and runs home",
    "The quick brown fox jumps over the lazy dog and runs home",
    "",
    None,
    " \t\n ",
    "one",
    "Ünï cödé 漢字 🙂 <|endoftext|> a|b | c",
    "word " * 3000 + "end",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows and columns with clashing names."""
    rows = [(i, t, None if i == 3 else "en", None if i % 4 == 3 else f"s{i % 2}", 7, "x", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, start string, size long"
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
