"""Streams resume from their checkpoint without losing or double-counting rows."""

import os

from pyspark.sql import functions as F

from churnlens.operators.cleaning import clean_events
from churnlens.operators.rollup import user_features
from churnlens.operators.sessions import sessions_with_owner
from churnlens.sources.events import RAW_EVENT_SCHEMA
from churnlens.streaming.common import batch_writer, latest_versions
from churnlens.streaming.features import stream_session_durations, stream_user_features
from churnlens.streaming.labels import stream_returned_users

from helpers import same_rows

FILES = ["2024-Jul.csv", "2024-Aug.csv"]


def make_events(spark):
    # Made-up export rows: a late row, a repeated row, a shared session, a bad time.
    rows = [
        ("2024-07-01 10:00:00 UTC", "view", 1, 1, "c1", "b1", 5.0, 10, "s1", "2024-Jul.csv"),
        ("2024-07-01 10:05:00 UTC", "purchase", 1, 1, "c1", "b1", 5.0, 10, "s1", "2024-Jul.csv"),
        ("2024-07-01 10:05:00 UTC", "purchase", 1, 1, "c1", "b1", 5.0, 10, "s1", "2024-Jul.csv"),
        ("2024-07-02 09:00:00", "cart", 2, 2, None, None, None, 11, "s2", "2024-Jul.csv"),
        ("2024-08-03 12:00:00 UTC", "view", 3, 3, "c2", "b2", 7.0, 11, "s1", "2024-Aug.csv"),
        ("2024-06-30 23:00:00 UTC", "view", 3, 3, "c3", "B1", 7.0, 12, "s3", "2024-Aug.csv"),
        ("2024-02-30 10:00:00 UTC", "view", 3, 3, "c3", "b3", 7.0, 13, "s4", "2024-Aug.csv"),
        ("2024-08-09 08:00:00 UTC", "view", 3, 3, "c3", "b3", float("nan"), 10, None, "2024-Aug.csv"),
    ]
    return spark.createDataFrame(rows, RAW_EVENT_SCHEMA)


def write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_user_features_resume(spark, tmp_path):
    events = make_events(spark)
    src = str(tmp_path / "src")
    os.makedirs(src)
    state = str(tmp_path / "state")
    write_part(events.filter(F.col("source_file") == "2024-Jul.csv"), str(tmp_path / "p1"), "x")
    # First run sees only the July file.
    for f in os.listdir(tmp_path / "p1" / "x"):
        if f.endswith(".parquet"):
            os.link(tmp_path / "p1" / "x" / f, os.path.join(src, "jul.parquet"))
    stream_user_features(spark, src, FILES, state)
    write_part(events.filter(F.col("source_file") == "2024-Aug.csv"), str(tmp_path / "p2"), "x")
    for f in os.listdir(tmp_path / "p2" / "x"):
        if f.endswith(".parquet"):
            os.link(tmp_path / "p2" / "x" / f, os.path.join(src, "aug.parquet"))
    got = stream_user_features(spark, src, FILES, state)
    # A restart with nothing new changes nothing.
    again = stream_user_features(spark, src, FILES, state)
    expected = user_features(clean_events(events.filter(F.col("source_file").isin(FILES))))
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert same_rows([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])


def test_sessions_and_returns(spark, tmp_path):
    events = make_events(spark)
    src = str(tmp_path / "src")
    events.write.parquet(src)
    sessions = stream_session_durations(spark, src, FILES, str(tmp_path / "s"), max_files_per_trigger=1)
    expected = sessions_with_owner(clean_events(events.filter(F.col("source_file").isin(FILES))))
    assert same_rows([tuple(r) for r in sessions.collect()], [tuple(r) for r in expected.collect()])
    returned = stream_returned_users(spark, src, ["2024-Aug.csv"], str(tmp_path / "r"))
    assert sorted(r["user_id"] for r in returned.collect()) == [10, 11, 12, 13]


def test_merged_batches_give_the_same_versions(spark, tmp_path):
    changes = str(tmp_path / "changes")
    write, expected = batch_writer(changes), {}
    for batch in range(8):
        rows = [(key, batch * 100 + key) for key in range(batch % 3, 12, 1 + batch % 4)]
        write(spark.createDataFrame(rows, "k int, v int"), batch)
        expected |= dict(rows)
        found = latest_versions(spark, changes, ["k"], ["v"], merge_after=3)
        assert dict(map(tuple, found.collect())) == expected
    # Batches 0 to 5 were merged in two steps and are no longer read.
    read = {path.split("/")[-2] for path in found.inputFiles()}
    assert read == {"upto=5", "batch_id=6", "batch_id=7"}
