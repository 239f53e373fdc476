"""Streaming absence labels: users seen again in the next month are not churners."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import path_exists
from churnlens.streaming.common import batch_writer, read_event_stream, run_to_completion


def stream_returned_users(
    spark: SparkSession, source: str, later_files: Sequence[str], state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct user_ids with any row (valid time or not) in ``later_files``.

    A stateful de-duplication on user_id (no watermark) emits each returning
    user once; the batch folders hold the union.
    """
    stream = read_event_stream(spark, source, max_files_per_trigger)
    returned = stream.filter(F.col("source_file").isin(list(later_files))).select("user_id").dropDuplicates(["user_id"])
    query = (
        returned.writeStream.outputMode("append")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(batch_writer(f"{state_dir}/changes"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    if not path_exists(spark, f"{state_dir}/changes"):
        return spark.createDataFrame([], "user_id bigint")  # no batch has run yet
    return spark.read.parquet(f"{state_dir}/changes").select("user_id").distinct()


def stream_churn_labels(
    cohort: DataFrame, spark: SparkSession, source: str, later_files: Sequence[str], state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """user_id, churn for every cohort user once the stream has caught up."""
    returned = stream_returned_users(spark, source, later_files, state_dir, max_files_per_trigger).withColumn(
        "_returned", F.lit(1)
    )
    return cohort.select("user_id").join(returned, "user_id", "left").select(
        "user_id", F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int").alias("churn")
    )
