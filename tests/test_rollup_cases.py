"""Hand-computed roll-up cases: NULL types, shared sessions, bad times, missing columns."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_events, quarantine_bad_events
from churnlens.operators.enrich import clip_caps, derive_features
from churnlens.operators.labels import active_cohort, label_by_absence, label_by_inactivity
from churnlens.operators.rollup import user_features
from churnlens.sources.events import load_period_events, require_event_columns

# Made-up events for the test, including an unparseable time ("junk").
ROWS = [
    ("2020-01-01 00:00:00 UTC", "view", 1, "s1", 10.0, "a", "x"),
    ("2020-01-01 00:10:00 UTC", "purchase", 1, "s1", 40.0, "a", "y"),
    ("2020-01-24 00:00:00 UTC", "purchase", 1, "s2", 60.0, "b", "y"),
    ("2020-01-17 00:00:00 UTC", None, 2, "s3", 5.0, None, None),
    ("2020-01-17 00:30:00 UTC", "cart", 3, "s3", 5.0, "a", None),
    ("2020-01-19 00:00:00 UTC", "purchase", 3, None, None, "a", None),
    ("2020-01-31 00:00:00 UTC", "purchase", 4, "s4", 80.0, "c", "z"),
    ("junk", "view", 5, "s5", 1.0, "a", "x"),
    ("2020-01-01 00:00:00 UTC", "view", 6, "s6", 2.0, "b", "x"),
]
SCHEMA = "event_time string, event_type string, user_id long, user_session string, price double, category_code string, brand string"

# user: clicks, purchases, session minutes, active days, recency, age, order value, spend, categories, brands
EXPECTED = {
    1: (1, 2, 5.0, 2, 7.0, 30.0, 50.0, 100.0, 2, 2),
    2: (1, 0, 30.0, 1, 14.0, 14.0, 0.0, 0.0, None, None),
    3: (1, 1, 0.0, 2, 12.0, 13.979167, 0.0, 0.0, 1, None),
    4: (0, 1, 0.0, 1, 31.0, 0.0, 80.0, 80.0, 1, 1),
    6: (1, 0, 0.0, 1, 30.0, 30.0, 0.0, 0.0, 1, 1),
}


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _table(df):
    return {r["user_id"]: tuple(round(v, 6) if isinstance(v, float) else v for v in list(r)[1:]) for r in df.collect()}


def test_rollup_matches_hand_computed(events):
    users = user_features(clean_events(events))
    assert _table(users) == EXPECTED


def test_rollup_counts_distinct_values_without_multiplying_events(events):
    users = user_features(clean_events(events), end_micros=0)
    assert "Expand" not in users._jdf.queryExecution().optimizedPlan().toString()


def test_clean_and_quarantine_partition_the_input(events):
    clean = clean_events(events)
    bad = quarantine_bad_events(events)
    assert clean.count() + bad.count() == events.count()
    assert [r["reason"] for r in bad.collect()] == ["bad_time"]


def test_cohort_and_labels(spark, events):
    users = user_features(clean_events(events))
    cohort = active_cohort(users, 14)
    assert sorted(r["user_id"] for r in cohort.collect()) == [1, 2, 3]
    later = spark.createDataFrame([(1,), (9,)], "user_id long")
    labels = {r["user_id"]: r["churn"] for r in label_by_absence(cohort, later).collect()}
    assert labels == {1: 0, 2: 1, 3: 1}
    inactive = {r["user_id"] for r in label_by_inactivity(users, 30).collect() if r["churn"] == 1}
    assert inactive == {4}


def test_caps_over_all_users(events):
    users = derive_features(user_features(clean_events(events)))
    caps = clip_caps(users, 0.99)
    assert caps["total_spend"][0] == pytest.approx(99.2)
    assert caps["n_unique_brands"][0] == pytest.approx(1.98)


def test_without_session_column(events):
    users = user_features(clean_events(events.drop("user_session")), has_sessions=False)
    for row in users.collect():
        assert row["avg_session_time"] == 0.0 and row["active_days"] == 0


def test_without_price_column(events):
    users = user_features(clean_events(events.drop("price")))
    for row in users.collect():
        assert row["avg_order_value"] == 0.0 and row["total_spend"] == 0.0


def test_missing_required_column_raises(events):
    with pytest.raises(ValueError):
        require_event_columns(events.drop("user_id"))


def test_load_period_rejects_missing_file(spark, events):
    tagged = events.withColumn("source_file", F.lit("2020-Jan.csv"))
    assert load_period_events(tagged, ["2020-Jan.csv"]).count() == len(ROWS)
    with pytest.raises(FileNotFoundError):
        load_period_events(tagged, ["2020-Jan.csv", "2020-Feb.csv"])


def test_default_filling_and_recency_rule(spark):
    from churnlens.operators.rollup import apply_recency_sentinel, fill_feature_defaults

    df = spark.createDataFrame(
        [(1, None, None, 0.0, None), (2, 3, 1.5, 4.0, 2)],
        "user_id long, clicks long, avg_session_time double, days_since_last_visit double, n_unique_brands long",
    )
    filled = {r["user_id"]: r for r in fill_feature_defaults(df).collect()}
    assert filled[1]["clicks"] == 0 and filled[1]["avg_session_time"] == 0.0 and filled[1]["n_unique_brands"] is None
    rec = {r["user_id"]: r["days_since_last_visit"] for r in apply_recency_sentinel(df, 30).collect()}
    assert rec == {1: 31.0, 2: 4.0}


def test_several_periods_take_two_passes_over_the_events(spark):
    rows = [("2024-07-01 00:00:00", "view", 1, "a", "x"), ("2024-07-03 00:00:00", "view", 2, "b", "x"), ("2024-08-09 00:00:00", "view", 1, "c", "y")]
    events = spark.createDataFrame(rows, "event_time string, event_type string, user_id long, user_session string, source_file string")
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    users = user_features(clean_events(events.mapInArrow(count, events.schema)), by="source_file")
    found = {(r["source_file"], r["user_id"]): r["account_age_days"] for r in users.collect()}
    assert found == {("x", 1): 2.0, ("x", 2): 0.0, ("y", 1): 0.0}
    # One for the users and one for their sessions.
    assert read.value == 2 * len(rows)
