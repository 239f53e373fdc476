"""Packing of tokenised examples into training sequences of one fixed length.

Every task packs the examples of its own input, so nothing is shuffled. An
example needs three things at once: tokens, one segment, and loss-bearing
tokens. The sequence being filled always takes the waiting example whose needs
point most in the direction of what the sequence still has to offer (the
largest dot product of the two vectors, each measure scaled by its limit).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, text_slices, whole_text
from churnlens.llm.encoding import broadcast_vocabulary, encoder_for


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


@dataclass
class Piece:
    """Tokens ``start`` to ``start + length`` of an example; the last ``loss`` of them bear loss."""

    example: int
    start: int
    length: int
    loss: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        rest = self.length - length
        kept_loss = max(0, self.loss - rest)
        return (
            Piece(self.example, self.start, length, kept_loss),
            Piece(self.example, self.start + length, rest, self.loss - kept_loss),
        )


class Packer:
    """Fills sequences from a pool of waiting pieces.

    Pieces of equal needs are one kind. The kinds stay in arrays that are changed
    piece by piece, so filling a sequence costs little however many wait.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self._tokens = np.zeros(0, np.int64)
        self._loss = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)
        self._pieces: list[list[Piece]] = []
        self._place: dict[tuple[int, int], int] = {}
        self._free: list[int] = []
        self.waiting = 0

    def add(self, piece: Piece) -> None:
        kind = (piece.length, piece.loss)
        at = self._place.get(kind)
        if at is None:
            if not self._free:
                self._make_room()
            at = self._place[kind] = self._free.pop()
            self._tokens[at], self._loss[at] = kind
        self._pieces[at].append(piece)
        self._counts[at] += 1
        self.waiting += piece.length

    def _make_room(self) -> None:
        old = len(self._pieces)
        more = max(old, 64)
        self._tokens, self._loss, self._counts = (
            np.concatenate([a, np.zeros(more, np.int64)]) for a in (self._tokens, self._loss, self._counts)
        )
        self._pieces += [[] for _ in range(more)]
        self._free = list(range(old + more - 1, old - 1, -1))

    def _take(self, at: int) -> Piece:
        piece = self._pieces[at].pop()
        self._counts[at] -= 1
        if not self._pieces[at]:
            del self._place[piece.length, piece.loss]
            self._free.append(at)
        self.waiting -= piece.length
        return piece

    def fill(self) -> list[Piece]:
        """One sequence: full, or as full as the pool allows, then cut to a power of two.

        When no whole piece fits, the longest is cut to close the gap, so a
        sequence stays short of its length only when segments, loss-bearing
        tokens or the pool run out.
        """
        tokens, segments, loss = self.limits.tokens, self.limits.segments, self.limits.loss_tokens
        placed: list[Piece] = []
        while tokens and segments and self.waiting:
            there = self._counts > 0
            fits = there & (self._tokens <= tokens) & (self._loss <= loss)
            if segments == 1:  # the last segment has to close the gap
                fits &= self._tokens == tokens
            if fits.any():
                # Every piece needs one segment, so that measure doesn't change the order.
                score = self._tokens * (tokens / self.limits.tokens**2) + self._loss * (loss / self.limits.loss_tokens**2)
                piece = self._take(int(np.where(fits, score, -1.0).argmax()))
            else:
                whole = self._take(int(np.where(there, self._tokens, -1).argmax()))
                length = min(tokens, whole.length, whole.length - whole.loss + loss)
                if not length:
                    self.add(whole)
                    break
                piece, rest = whole.cut(length) if length < whole.length else (whole, None)
                if rest:
                    self.add(rest)
            placed.append(piece)
            tokens, segments, loss = tokens - piece.length, segments - 1, loss - piece.loss
        return self._trim(placed)

    def _trim(self, placed: list[Piece]) -> list[Piece]:
        """Cut a short sequence to the largest power of two, which needs no padding."""
        total = sum(p.length for p in placed)
        if total in (0, self.limits.tokens):
            return placed
        over = total - (1 << (total.bit_length() - 1))
        while over:
            last = placed.pop()
            if last.length > over:
                kept, last = last.cut(last.length - over)
                placed.append(kept)
            self.add(last)
            over -= last.length
        return placed


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, limits: Limits | None = None, vocabulary_path: str | None = None, pool_tokens: int = 1 << 20
) -> DataFrame:
    """Pack every whole text, closed by the end id, into sequences.

    One row per piece, with its place in the document (``start``) and in the
    sequence (``offset``) and its token ids. ``loss_from`` (long, optional in
    ``docs``) is the number of leading tokens that bear no loss, such as a
    prompt; without it all tokens do. At most ``pool_tokens`` wait in memory.
    A NULL text holds the end id alone; repeated rows are packed one by one.
    """
    limits = limits or Limits()
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    silent = F.coalesce(F.col("loss_from").cast("long"), F.lit(0)) if "loss_from" in docs.columns else F.lit(0).cast("long")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_for(vocabulary.value), Packer(limits)
        sequence = TaskContext.get().partitionId() << 40
        held: dict[int, list] = {}  # waiting examples: doc_id, ids, tokens not yet placed
        number = 0

        def emit(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows: list[tuple] = []
            while packer.waiting > least:
                offset = 0
                for p in packer.fill():
                    doc = held[p.example]
                    ids = doc[1][4 * p.start : 4 * (p.start + p.length)]
                    rows.append((doc[0], p.start, p.length, len(doc[1]) // 4, sequence, offset, ids))
                    offset += p.length
                    doc[2] -= p.length
                    if not doc[2]:
                        del held[p.example]
                sequence += 1
            if rows:
                kinds = [pa.int64()] * 6 + [pa.binary()]
                arrays = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    arrays, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
                )

        for rows, texts in text_slices(batches):
            ids = encoder.encode([t.decode() for t in texts])
            for doc_id, quiet, own in zip(
                rows.column("doc_id").to_pylist(), rows.column("loss_from").to_pylist(), ids, strict=True
            ):
                n = len(own) // 4
                held[number] = [doc_id, own, n]
                whole = Piece(number, 0, n, n - min(max(quiet, 0), n))
                while whole.length > limits.tokens:
                    first, whole = whole.cut(limits.tokens)
                    packer.add(first)
                packer.add(whole)
                number += 1
            yield from emit(pool_tokens)
        yield from emit(0)

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"), silent.alias("loss_from")
    ).mapInArrow(pack, _SCHEMA)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where every piece of every document went, with a checksum of its ids."""
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens."""
    return packed_pieces(read_table(spark, data_dir, "documents"))
