"""Token-id tables that give back single short documents cheaply.

Ids are little-endian unsigned 32-bit integers. Each document is compressed on
its own with one zstandard dictionary that all documents share. A table folder
holds ``dictionary`` (the dictionary and its hash) and ``blocks``: rows of
about ``block_bytes`` of compressed documents in ascending document order, each
with the dictionary's hash and an index of where every document begins. Reading
one document takes its slice of a block and the dictionary, nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, text_slices, whole_text
from churnlens.llm.encoding import broadcast_vocabulary, encoder_for
from churnlens.session import fresh_dir

_BLOCKS = (
    "part long, block long, first_start long, dictionary_hash string, doc_id array<long>, "
    "n_tokens array<long>, offset array<long>, payload binary"
)


def train_dictionary(docs: DataFrame, vocabulary, samples: int = 1000, longest: int = 16_384, size: int = 65_536) -> bytes:
    """Dictionary trained on the ids of ``samples`` short documents, picked by a hash of their id.

    Short documents are those that gain from a dictionary. It only changes how
    small the stored bytes get, never the ids. Empty if there is too little to
    train on.
    """
    # A share of the ids that leaves about four times the samples, so that tasks rank few texts.
    share = 4 * samples / max(docs.count(), 1)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(min(share, 1.0) * (1 << 30))
    short = docs.where(drawn & (F.length("text") <= longest)).orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    texts = [row["text"] for row in short.select("text").limit(samples).collect()]
    ids = encoder_for(vocabulary.value).encode(texts)
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_table(
    docs: DataFrame, path: str, vocabulary_path: str | None = None, block_bytes: int = 1 << 20
) -> None:
    """Encode every whole text and write the ids to a new table at ``path``.

    A NULL text is empty and holds the end id alone; a NULL ``doc_id`` sorts
    first; rows with equal ids are all kept, next to each other.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    vocabulary = broadcast_vocabulary(spark, vocabulary_path)
    dictionary = train_dictionary(docs, vocabulary)
    digest = hashlib.sha256(dictionary).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(vocabulary.value)
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=1, dict_data=shared, write_content_size=True).compress
        part, block, written = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        counts: list[int] = []
        packed: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, written, doc_ids, counts, packed
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in packed])]).astype(np.int64)
            row = {
                "part": [part], "block": [block], "first_start": [written], "dictionary_hash": [digest],
                "doc_id": [doc_ids], "n_tokens": [counts], "offset": [offsets.tolist()], "payload": [b"".join(packed)],
            }
            block, written = block + 1, written + sum(counts)
            doc_ids, counts, packed = [], [], []
            return pa.RecordBatch.from_pydict(row, schema=_BLOCK_SCHEMA)

        held = 0
        for rows, texts in text_slices(batches):
            ids = encoder.encode([t.decode() for t in texts])
            for doc_id, own in zip(rows.column("doc_id").to_pylist(), ids, strict=True):
                doc_ids.append(doc_id)
                counts.append(len(own) // 4)
                packed.append(pack(own))
                held += len(packed[-1])
                if held >= block_bytes:
                    yield flush()
                    held = 0
        if doc_ids:
            yield flush()

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _BLOCKS).write.parquet(f"{path}/blocks")
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash string, content binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")


_BLOCK_SCHEMA = pa.schema(
    [
        ("part", pa.int64()), ("block", pa.int64()), ("first_start", pa.int64()), ("dictionary_hash", pa.string()),
        ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())), ("offset", pa.list_(pa.int64())),
        ("payload", pa.binary()),
    ]
)


def read_token_table(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (binary).

    ``start`` counts the ids of all documents before this one. With
    ``doc_ids``, only these documents are decompressed.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, dictionary = stored["dictionary_hash"], bytes(stored["content"])
    if hashlib.sha256(dictionary).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each task that wrote the table, so one window partition is enough.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = parts.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS part_start")
    wanted = set(doc_ids) if doc_ids is not None else None

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != digest:
                    raise ValueError("a block was written with another dictionary")
                counts = np.array(row["n_tokens"], np.int64)
                starts = row["part_start"] + row["first_start"] + np.cumsum(counts) - counts
                keep = [i for i, d in enumerate(row["doc_id"]) if wanted is None or d in wanted]
                at, payload = row["offset"], row["payload"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["doc_id"][i] for i in keep], pa.int64()),
                        pa.array(starts[keep], pa.int64()),
                        pa.array(counts[keep], pa.int64()),
                        pa.array([unpack(payload[at[i] : at[i + 1]]) for i in keep], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    if wanted is not None:
        blocks = blocks.where(F.arrays_overlap("doc_id", F.array(*[F.lit(d).cast("long") for d in wanted])))
    return blocks.join(F.broadcast(before), "part").drop("part", "block").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_table_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token table of ``documents``, read it back and return each document's place and checksum."""
    path = fresh_dir(spark, "tokens")
    write_token_table(read_table(spark, data_dir, "documents"), path)
    return read_token_table(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
