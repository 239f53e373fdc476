"""Kept histories, grouped metrics, stored versions and the month-by-month plans."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from churnlens.plans.cohorts import period_user_table
from churnlens.session import fresh_dir
from churnlens.sources.events import read_events
from churnlens.sources.sinks import newest_table, publish_table, write_for_lookup, write_partitions
from churnlens.sources.tables import table_path


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return read_events(spark, table_path(small_dir, "shop_events"))


def test_earlier_versions_stay_readable(spark):
    first = publish_table(spark.range(3), "numbers")
    second = publish_table(spark.range(5), "numbers")
    assert (first.count(), second.count(), newest_table(spark, "numbers").count()) == (3, 5, 5)


def test_lookup_files_cover_stretches_of_keys(spark):
    rows = spark.range(0, 1000, 1, 7).selectExpr("(id * 37) % 1000 AS user_id", "id AS x")
    stored = write_for_lookup(rows, fresh_dir(spark, "lookup"), "user_id", 250)
    ranges = stored.groupBy(F.input_file_name()).agg(F.min("user_id").alias("low"), F.max("user_id").alias("high")).orderBy("low").collect()
    assert len(ranges) == 4 and all(a["high"] < b["low"] for a, b in zip(ranges, ranges[1:]))
    assert stored.where("user_id = 74").first()["x"] == 2 and stored.count() == 1000


def test_a_month_replaces_only_itself(spark):
    path = fresh_dir(spark, "by_month")
    scores = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "user_id long, month string")
    write_partitions(scores, path, "month")
    stored = write_partitions(spark.createDataFrame([(9, "a")], scores.schema), path, "month")
    assert sorted(map(tuple, stored.collect())) == [(3, "b"), (9, "a")]
