"""Readers for the stored model and report tables.

Model tables may carry exact copies of a row (a node or candidate stored
twice); readers keep one copy per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_gbt_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree-node table of the saved boosted model, one row per (tree_id, node_id)."""
    return read_table(spark, data_dir, "gbt_trees").dropDuplicates(["tree_id", "node_id"])


def read_logit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, order and fill values of the saved logistic model."""
    return read_table(spark, data_dir, "logit_weights").dropDuplicates(["feature"])


def read_candidate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout results of past runs, one row per (run_id, model)."""
    return read_table(spark, data_dir, "candidate_report").dropDuplicates(["run_id", "model"])


def read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_predictions")
