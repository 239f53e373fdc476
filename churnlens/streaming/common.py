"""Shared plumbing: reading the event stream and storing changed keys per batch."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlens.sources.events import RAW_EVENT_SCHEMA

#: Batches after which their newest versions are stored together.
MERGE_AFTER = 20


def read_event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Event exports arriving as Parquet files in the folder ``path``.

    ``path`` may also name one file; the stream then watches its folder for
    files of that name only.
    """
    reader = spark.readStream.schema(RAW_EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def batch_writer(changes_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: overwrite ``changes_dir/batch_id=<id>`` with the batch.

    Overwriting by batch id makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={int(batch_id)}")

    return write


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _numbered_folders(spark: SparkSession, folder: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` in ``folder``, in order; with ``complete``, of fully written ones only."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    found = [status.getPath() for status in fs.listStatus(jpath) if status.getPath().getName().startswith(prefix)]
    if complete:
        found = [path for path in found if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS"))]
    return sorted(int(path.getName()[len(prefix) :]) for path in found)


def latest_versions(
    spark: SparkSession, changes_dir: str, keys: list[str], values: list[str], merge_after: int = MERGE_AFTER
) -> DataFrame:
    """The newest stored version of each key across all batch folders.

    Call it when no batch is being written. Once ``merge_after`` batches have
    come in, their newest versions are stored beside ``changes_dir`` and later
    calls read these instead; the batches themselves stay where they are.
    """
    merged_dir = f"{changes_dir.rstrip('/')}-merged"
    merged = _numbered_folders(spark, merged_dir, "upto=", complete=True)[-1:]
    batches = [n for n in _numbered_folders(spark, changes_dir, "batch_id=") if not merged or n > merged[0]]
    columns = [*keys, *values, F.col("batch_id").cast("long").alias("batch_id")]
    parts = [spark.read.parquet(f"{merged_dir}/upto={n}") for n in merged]
    if batches or not merged:
        paths = [f"{changes_dir}/batch_id={n}" for n in batches] or [changes_dir]
        parts.append(spark.read.option("basePath", changes_dir).parquet(*paths))
    versions = reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"), F.max("batch_id").alias("batch_id"))
    latest = latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], "batch_id")
    if len(batches) >= merge_after:
        path = f"{merged_dir}/upto={batches[-1]}"
        latest.write.mode("overwrite").parquet(path)
        latest = spark.read.parquet(path)
    return latest.drop("batch_id")
