"""The training workflow from train and test rows to stored artifacts, with few rounds."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from churnlens.config import NEWEST_MONTH, Settings
from churnlens.plans.cohorts import build_train_test
from churnlens.sources.events import read_events
from churnlens.sources.tables import table_path


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return build_train_test(read_events(spark, table_path(f"{data_root}/sf0.01", "shop_events")))


def test_inactivity_threshold_labels_the_newest_month(spark, data_root):
    events = read_events(spark, table_path(f"{data_root}/sf0.001", "shop_events"))
    settings = Settings(periods=NEWEST_MONTH, inactivity_threshold=4.5)
    found = build_train_test(events, settings)
    assert found.labels_source == "synthetic_inactive_days>4.5"
    rows = found.test.select("days_since_last_visit", "churn").collect()
    assert {r["churn"] for r in rows} == {0, 1} and all(r["churn"] == (r["days_since_last_visit"] > 4.5) for r in rows)
    usual = build_train_test(events, dataclasses.replace(settings, inactivity_threshold=30))
    assert usual.labels_source == "synthetic_inactive_days>30" and usual.test.agg(F.max("churn")).first()[0] == 0
