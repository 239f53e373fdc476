"""Helpers shared by the training-data operators.

A document table has ``doc_id`` and ``text``; every other column is ignored
unless an operator says otherwise. A NULL text counts as the empty text.
"""

from __future__ import annotations

import ctypes
import functools
import gc
import sys
import tempfile
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import churnlens
from churnlens.sources.sinks import materialize

#: Bytes of text handled at once inside a task.
SLICE_BYTES = 4 << 20

#: Lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


@functools.lru_cache(maxsize=8)
def _send_package(application_id: str) -> None:
    root = Path(churnlens.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="churnlens-")) / "churnlens.zip"
    with zipfile.ZipFile(archive, "w") as target:
        for file in sorted(root.rglob("*.py")):
            target.write(file, file.relative_to(root.parent))
    SparkSession.active().sparkContext.addPyFile(str(archive))


def free_memory() -> None:
    """Give up what finished work left behind in this process.

    Workers outlive their tasks, and the driver outlives a fit. Without this, the
    pieces that an encoder remembers and memory that was freed but never returned
    stay beside whatever the next stage needs.
    """
    encoding = sys.modules.get("churnlens.llm.encoding")
    if encoding:
        encoding.encoder_for.cache_clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder. Once per application, this also sends the package to the executors."""
    _send_package(spark.sparkContext.applicationId)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, or the empty text where it is NULL."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out_fold(column: str, remainder: int) -> Column:
    """Whether crc32 of the id written as text leaves ``remainder`` when divided by 5."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 5 == remainder, F.lit(False))


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows with about ``limit`` bytes of text.

    A longer text forms a run of its own; texts are never cut.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + limit, side="right")))
            rows = batch.slice(begin, end - begin)
            cut = texts.slice(begin, end - begin).cast(pa.binary())
            yield rows, [t or b"" for t in cut.to_pylist()]
            begin = end


def lower_words(text: bytes) -> list[bytes]:
    """Words ``[^\\x20\\x09-\\x0D]+`` of a UTF-8 text with A-Z lower-cased."""
    return text.translate(ASCII_LOWER).split()


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    if not words:
        return np.empty(0, np.uint64)
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def broadcast_if_small(stored: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of a few narrow columns for broadcast if it has at most so many rows.

    The other side then isn't shuffled; a larger table is joined as any other.
    """
    return F.broadcast(stored) if stored.count() <= rows else stored


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], int(row["h"] or 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked node: ``node`` and ``component_id``, its smallest node.

    ``edges`` has the long columns ``u`` and ``v``. Alternates two steps that
    hang every node below smaller neighbours until only stars are left; each
    step is a grouped minimum and a join, and its result is stored so that a
    lost executor never costs more than one step.
    """
    current = materialize(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "links",
    )
    state = _fingerprint(current)
    while state[0]:
        both = current.union(current.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(low, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        current = materialize(small, "links")
        after = _fingerprint(current)
        if after == state:
            break
        state = after
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
    return members.union(current.select(F.col("v").alias("node"), F.col("v").alias("component_id"))).distinct()
