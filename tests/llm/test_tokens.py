from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnlens.llm import packing, token_files
from churnlens.llm.encoding import default_vocabulary


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def ids_of(raw) -> list[int]:
    return np.frombuffer(bytes(raw), "<u4").tolist()


def test_token_table_round_trip(spark, odd_docs, plain_ids, tmp_path):
    path = str(tmp_path / "table")
    token_files.write_token_table(odd_docs, path, block_bytes=64)
    rows = sorted(token_files.read_token_table(spark, path).collect(), key=lambda r: r["doc_id"])
    start = 0
    for row, doc in zip(rows, odd_docs.orderBy("doc_id").collect(), strict=True):
        assert (row["doc_id"], row["start"], ids_of(row["ids"])) == (doc["doc_id"], start, plain_ids(doc["text"]))
        start += row["n_tokens"]
    some = token_files.read_token_table(spark, path, doc_ids=[6]).collect()
    assert [ids_of(r["ids"]) for r in some] == [plain_ids(odd_docs.where("doc_id = 6").first()["text"])]


def test_token_table_of_no_documents(spark, no_docs, tmp_path):
    token_files.write_token_table(no_docs, str(tmp_path / "none"))
    assert token_files.read_token_table(spark, str(tmp_path / "none")).count() == 0


def check_sequences(pieces, limits):
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p["offset"])
        total = 0
        for p in own:
            assert p["offset"] == total
            total += p["length"]
        assert total <= limits.tokens and len(own) <= limits.segments
    return {k: sum(p["length"] for p in v) for k, v in sequences.items()}


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(64, 3, 40)])
def test_every_token_is_packed_once(odd_docs, plain_ids, limits):
    pieces = packing.pack_documents(odd_docs, limits).collect()
    sums = check_sequences(pieces, limits)
    assert all(n == limits.tokens or n & (n - 1) == 0 for n in sums.values())
    for doc in odd_docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == doc["doc_id"]), key=lambda p: p["start"])
        assert sum((ids_of(p["ids"]) for p in own), []) == plain_ids(doc["text"])
        assert {p["doc_tokens"] for p in own} == {len(plain_ids(doc["text"]))}


def test_loss_bearing_tokens_are_limited(spark):
    docs = spark.createDataFrame([(i, "a b c d e f g", 5) for i in range(40)], "doc_id long, text string, loss_from long")
    limits = packing.Limits(tokens=32, segments=8, loss_tokens=6)
    pieces = packing.pack_documents(docs.coalesce(1), limits).collect()
    loss = defaultdict(int)
    for p in pieces:
        loss[p["sequence_id"]] += max(0, p["start"] + p["length"] - max(p["start"], 5))
    assert max(loss.values()) <= 6
    check_sequences(pieces, limits)


def test_packing_no_documents(no_docs):
    assert packing.pack_documents(no_docs).count() == 0


def test_packer_keeps_its_kinds_of_pieces_in_place():
    """Filling never goes through the pool again: kinds stay where they are, and places of used-up ones are taken anew."""
    packer, number = packing.Packer(packing.Limits(128)), 0
    for turn in range(20):
        for length in range(turn % 3 + 1, 120, 2):
            packer.add(packing.Piece(number, 0, length, length))
            number += 1
        while packer.waiting > 500:
            assert sum(p.length for p in packer.fill()) == 128
    assert len(packer._pieces) == 128
    while packer.waiting:
        assert packer.fill()
    assert not packer._counts.any() and not any(packer._pieces) and not packer._place
