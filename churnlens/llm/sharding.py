"""Uniform shuffle of documents into shards whose row counts are exact.

How many rows each stored part sends to each shard is drawn first: a matrix of
hypergeometric counts whose rows add up to the parts and whose columns add up to
the wanted shard sizes. Every part then deals its rows by a random permutation
that fits its counts, the rows move to their shards, and are permuted there
again. All orders of the documents are equally likely, and no shard is off by a
row.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, whole_text
from churnlens.sources.sinks import materialize

#: monotonically_increasing_id keeps the row within its part in the lower bits.
_ROW_BITS = 33

#: Largest population that numpy's hypergeometric samplers take.
_NUMPY_LIMIT = 1_000_000_000

#: Pieces into which a shard is cut for its second permutation, for each stored part and shard.
_PIECES_PER_PART = 4


def draw_large(rng: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """How many of ``taken`` draws without replacement are good, for populations of any size.

    Inverts the distribution around its mean; beyond 12 standard deviations
    nothing is left that a random number could tell apart.
    """
    total = good + bad
    if not taken or not good:
        return 0
    mean = taken * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * ((total - taken) / max(total - 1, 1))) + 12
    low, high = max(0, taken - bad, int(mean - spread)), min(good, taken, int(mean + spread) + 1)
    x = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - x) * (taken - x)) - np.log((x + 1) * (bad - taken + x + 1))
    heights = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(heights - heights.max()))
    return low + int(np.searchsorted(mass, rng.random() * mass[-1], side="right"))


def _share(rng: np.random.Generator, columns: np.ndarray, taken: int) -> np.ndarray:
    """What ``taken`` draws without replacement take from each column."""
    left = int(columns.sum())
    if left < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(columns, taken, method="marginals")
    out = np.zeros_like(columns)
    for i, own in enumerate(columns.tolist()):
        left -= own
        out[i] = draw_large(rng, own, left, taken)
        taken -= int(out[i])
    return out


def communication_matrix(parts: np.ndarray, shards: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Rows that each part sends to each shard when all orders of the rows are equally likely.

    Halves the parts again and again and draws what each half gets of every
    shard, so that row and column sums always hold.
    """
    if len(parts) == 1:
        return shards[None, :]
    half = len(parts) // 2
    first = _share(rng, shards, int(parts[:half].sum()))
    return np.concatenate(
        [communication_matrix(parts[:half], first, rng), communication_matrix(parts[half:], shards - first, rng)]
    )


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """All rows in random order, dealt to shards 0 to ``shards - 1`` of equal row counts, at most one apart.

    Adds ``shard`` and ``slot`` (place in the shard, gapless from 0); columns of
    these names in ``docs`` give way. Every other column moves along untouched,
    NULLs and empty or very long texts included, and repeated rows each get a
    slot. An empty table gives an empty one. The driver holds one count for each
    part and shard, whatever the number of rows.
    """
    stored = materialize(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "shuffle")
    counts = dict(stored.groupBy(F.shiftright("row", _ROW_BITS)).count().collect())
    parts = np.array(sorted(counts), np.int64)
    sizes = np.array([counts[p] for p in parts.tolist()], np.int64)
    total = int(sizes.sum())
    wanted = total // shards + (np.arange(shards) < total % shards)
    matrix = communication_matrix(sizes, wanted, np.random.default_rng(seed)) if total else np.zeros((0, shards), np.int64)
    pieces = -(-_PIECES_PER_PART * len(parts) // shards) or 1
    held = docs.sparkSession.sparkContext.broadcast((parts, matrix))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sent = held.value

        @functools.lru_cache(maxsize=1)
        def dealt(part: int) -> tuple[np.ndarray, ...]:
            own = np.random.default_rng([seed, part])
            to = own.permutation(np.repeat(np.arange(shards, dtype=np.int32), sent[np.searchsorted(known, part)]))
            return to, own.integers(pieces, size=len(to), dtype=np.int32), own.integers(1 << 62, size=len(to))

        for batch in batches:
            row = batch.column(batch.schema.get_field_index("row")).to_numpy()
            part, within = row >> _ROW_BITS, row & ((1 << _ROW_BITS) - 1)
            out = [np.empty(len(row), t) for t in (np.int32, np.int32, np.int64)]
            for p in np.unique(part).tolist():
                here = part == p
                for target, source in zip(out, dealt(p), strict=True):
                    target[here] = source[within[here]]
            rest = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "row"]
            names = [n for n in batch.schema.names if n != "row"]
            yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, out)], names=[*names, "shard", "piece", "turn"])

    added = "shard int, piece int, turn long"
    sent = stored.select("row").mapInArrow(deal, added).groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = sent.select(
        "shard", "piece", (F.sum("n").over(Window.partitionBy("shard").orderBy("piece")) - F.col("n")).alias("before")
    )
    kind = stored.schema["document"].dataType.simpleString()
    moved = stored.mapInArrow(deal, f"document {kind}, {added}").withColumn(
        "place", F.row_number().over(Window.partitionBy("shard", "piece").orderBy("turn")) - 1
    )
    kept = [F.col("document").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return moved.join(before, ["shard", "piece"]).select(*kept, "shard", (F.col("before") + F.col("place")).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in random order in 24 shards of equal row counts."""
    text = whole_text()
    return shuffle_into_shards(read_table(spark, data_dir, "documents"), 24).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
