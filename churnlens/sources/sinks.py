"""Writers: tables, scored users and JSON documents, each read back after writing.

Reading a written table back cuts the lineage, so later stages start from
stored files instead of recomputing the whole plan.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import fresh_dir, work_dir


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).csv(path)
        return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)
    writer.format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as the newest version of a named table and return it.

    Each version has a folder of its own, so tables read earlier stay readable;
    :func:`newest_table` finds the last one that was written whole.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "tables", name)
    df.write.parquet(path)
    made = spark.createDataFrame([(time.time_ns(), path)], "written long, path string")
    made.coalesce(1).write.mode("append").parquet(work_dir(spark, "versions", name))
    return spark.read.parquet(path)


def newest_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest version of a table stored by :func:`publish_table`."""
    versions = spark.read.parquet(work_dir(spark, "versions", name))
    return spark.read.parquet(versions.orderBy(F.desc("written")).first()["path"])


def write_partitions(df: DataFrame, path: str, column: str) -> DataFrame:
    """Store ``df`` in one folder per value of ``column`` and return the stored table.

    Values that ``df`` holds are replaced; folders of all others stay as they are.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_for_lookup(df: DataFrame, path: str, key: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Overwrite ``path`` with ``df`` sorted by ``key``, in files that each cover a stretch of keys.

    With the value ranges and Bloom filters that files then carry, a lookup by
    key reads only the parts that can hold it.
    """
    files = max(1, -(-df.count() // rows_per_file))
    (
        df.repartitionByRange(files, key)
        .sortWithinPartitions(key)
        .write.mode("overwrite")
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option(f"parquet.bloom.filter.expected.ndv#{key}", str(rows_per_file))
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON document per row (nested columns kept)."""
    df.write.mode("overwrite").json(path)


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read documents written by :func:`write_json_documents` with their schema."""
    return spark.read.schema(schema).json(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in a new folder under the shared work folder
    and return the stored table.

    Used before multi-pass steps (exact quantiles, exact sampling) so each
    pass reads a small stored table instead of recomputing the plan, and so
    a lost executor never forces a rerun from the raw events.
    """
    path = fresh_dir(df.sparkSession, "stage", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
