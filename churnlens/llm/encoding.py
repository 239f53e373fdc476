"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: Id that closes every document.
END_ID = 1

#: Vocabulary file used when none is given.
VOCABULARY = "word_bpe_49k.json"


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_vocabulary(path: str) -> str:
    """The vocabulary file as text; small, so that tasks can carry it to any machine."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts piece by piece between blanks and remembers the pieces.

    The vocabulary never merges across a blank or a line feed, so the ids of a
    text are those of its pieces in order. ``encode`` gives little-endian
    unsigned 32-bit ids, closed by the end id.
    """

    #: Stands between new pieces, so that many are encoded in one call.
    _BAR = "|"

    def __init__(self, vocabulary: str, end_id: int = END_ID, remember: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._bar_id = self._tokenizer.encode(self._BAR, add_special_tokens=False).ids[0]
        self._end = np.uint32(end_id).astype("<u4").tobytes()
        self._remember = remember
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [t.replace("\n", " ").split(" ") for t in texts]
        known = self._known
        if len(known) > self._remember:
            known.clear()
            known[""] = b""
        self._learn(set().union(*pieces).difference(known))
        return [b"".join(map(known.__getitem__, p)) + self._end for p in pieces]

    def _learn(self, new: set[str]) -> None:
        alone = [p for p in new if self._BAR in p]
        for piece in alone:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
            self._known[piece] = np.array(ids, dtype="<u4").tobytes()
        rest = list(new.difference(alone))
        runs = [rest[i : i + 200] for i in range(0, len(rest), 200)]
        joined = self._tokenizer.encode_batch_fast([f" {self._BAR} ".join(r) for r in runs], add_special_tokens=False)
        for run, found in zip(runs, joined, strict=True):
            ids = np.array(found.ids, dtype="<u4")
            bars = np.flatnonzero(ids == self._bar_id).tolist()
            raw = ids.tobytes()
            for piece, begin, end in zip(run, [0, *(b + 1 for b in bars)], [*bars, len(ids)], strict=True):
                self._known[piece] = raw[4 * begin : 4 * end]


@functools.lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> WordEncoder:
    """The worker process's encoder, kept from task to task with the pieces it knows."""
    # Every core has a task of its own; more threads would only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(vocabulary)


def broadcast_vocabulary(spark: SparkSession, path: str | None):
    """The vocabulary (about 2 MB whatever the corpus) as a broadcast value."""
    return spark.sparkContext.broadcast(load_vocabulary(path or default_vocabulary()))
