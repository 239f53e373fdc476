"""Export report and labels on hand-made events."""

from __future__ import annotations

import datetime
from dataclasses import replace

import pytest

from churnlens.config import Settings
from churnlens.functions.timeparse import bad_time_reason
from churnlens.operators.exports import export_quality_report, row_digest
from churnlens.plans.cohorts import build_train_test

NAN = float("nan")

# Made-up rows for the test, with unreadable times and repeated rows.
ROWS = [
    ("2024-Jul.csv", "2024-07-01 10:00:00 UTC", "view", 1, "s1", 5.0),
    ("2024-Jul.csv", "2024-07-01 10:00:00 UTC", "view", 1, "s1", 5.0),
    ("2024-Jul.csv", "2024-06-30 23:59:59", "purchase", 2, None, NAN),
    ("2024-Jul.csv", "2024-06-30 23:59:59", "purchase", 2, None, NAN),
    ("2024-Jul.csv", "2024-02-30 10:00:00 UTC", "VIEW", 2, "s2", None),
    ("2024-Jul.csv", None, None, 3, "s3", 1.0),
    ("extra.csv", "2024-07-01 10:00:00 UTC\n", "purchase", 1, "s1", 2.0),
]
SCHEMA = "source_file string, event_time string, event_type string, user_id long, user_session string, price double"


def test_export_quality_report(spark):
    found = {r["source_file"]: tuple(r)[1:] for r in export_quality_report(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    july = found["2024-Jul.csv"]
    assert july[:4] == (6, 3, 1, 1)
    assert july[6:] == (2, 2, 2, 2, 2)
    assert all(isinstance(t, datetime.datetime) for t in july[4:6])
    assert found["extra.csv"] == (1, 1, 0, 1, None, None, None, 0, 0, 0, 0)


def test_digests_tell_rows_apart_as_a_comparison_does(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), (None, "ab", NAN), (None, "ab", NAN), ("ab", None, NAN), ("", "ab", NAN), ("-", "ab", NAN), ("a", "b", None)]
    table = spark.createDataFrame(rows, "x string, y string, z double")
    assert table.select(row_digest(table)).distinct().count() == table.distinct().count() == 6


def test_time_with_a_line_feed_is_bad(spark):
    rows = spark.createDataFrame([("2024-07-01 10:00:00\n",), ("2024-07-01 10:00:00",)], "t string")
    assert [r[0] for r in rows.select(bad_time_reason(rows["t"])).collect()] == ["bad_time", None]


@pytest.mark.parametrize("future", [(), ("2024-Dec.csv",)])
def test_inactivity_labels_without_a_future_month(spark, future):
    rows = [
        (f"2024-{m}.csv", f"2024-{n}-{day:02d} 10:00:00 UTC", "purchase", user, f"{m}{user}", 5.0, "a", "b", 1, 1)
        for m, n in (("Jul", "07"), ("Nov", "11"))
        for user in range(30)
        for day in (20 + user % 8,)
    ]
    events = spark.createDataFrame(rows, SCHEMA + ", category_code string, brand string, product_id long, category_id long")
    settings = Settings()
    built = build_train_test(events, replace(settings, periods=replace(settings.periods, future=future)))
    assert built.labels_source == "synthetic_inactive_days>30"
    assert {r["churn"] for r in built.test.select("churn").collect()} == {0}
    # Users whose last event ends the period count as inactive and leave the cohort.
    assert built.test.count() == 27
