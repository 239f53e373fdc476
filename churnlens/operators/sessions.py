"""Session-level aggregates: durations, owners and shared sessions.

Sessions are given by the ``user_session`` key, not derived from gaps. A
session belongs to the user of its earliest event (lowest user_id on equal
times). Events are partially aggregated before the shuffle, so a hot session
is pre-combined on the map side, and rows without a session are dropped
before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.timeparse import minutes_between


def _with_session(valid_events: DataFrame) -> DataFrame:
    return valid_events.filter(F.col("user_session").isNotNull())


def session_visits(valid_events: DataFrame, by: str | None = None) -> DataFrame:
    """First and last time and event count of each user in each session.

    Picking a session's owner needs a sort; summing up by user first doesn't.
    """
    keys = ["user_session"] if by is None else [by, "user_session"]
    return _with_session(valid_events).groupBy(*keys, "user_id").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("n")
    )


def session_table(valid_events: DataFrame, by: str | None = None) -> DataFrame:
    """One row per session (per period when ``by`` names a period column):
    start, end, minutes, event count and owner."""
    keys = ["user_session"] if by is None else [by, "user_session"]
    agg = session_visits(valid_events, by).groupBy(*keys).agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("n").alias("n_events"),
        F.min_by("user_id", F.struct("first_time", "user_id")).alias("owner_user_id"),
    )
    return agg.withColumn("session_minutes", minutes_between(F.col("session_end"), F.col("session_start")))


def session_durations(valid_events: DataFrame) -> DataFrame:
    """user_session, session_start, session_end, session_minutes, n_events."""
    return session_table(valid_events).select(
        "user_session", "session_start", "session_end", "session_minutes", "n_events"
    )


def session_owner(valid_events: DataFrame) -> DataFrame:
    """user_session, owner_user_id: the user of the session's earliest event."""
    return (
        _with_session(valid_events)
        .groupBy("user_session")
        .agg(F.min_by("user_id", F.struct("event_time", "user_id")).alias("owner_user_id"))
    )


def sessions_with_owner(valid_events: DataFrame) -> DataFrame:
    """user_session, owner_user_id, session_minutes.

    Durations and owners come from the same aggregation, so no join is needed.
    """
    return session_table(valid_events).select("user_session", "owner_user_id", "session_minutes")


def shared_sessions(valid_events: DataFrame) -> DataFrame:
    """Sessions holding events of at least two users, with their owner."""
    agg = _with_session(valid_events).groupBy("user_session").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count(F.lit(1)).alias("n_events"),
        F.min_by("user_id", F.struct("event_time", "user_id")).alias("owner_user_id"),
    )
    return agg.filter(F.col("n_users") >= 2).select("user_session", "n_users", "n_events", "owner_user_id")


def owned_session_time(sessions: DataFrame, by: str | None = None) -> DataFrame:
    """user_id, avg_session_time: mean minutes over the sessions a user owns."""
    keys = [F.col("owner_user_id").alias("user_id")] if by is None else [F.col(by), F.col("owner_user_id").alias("user_id")]
    return sessions.groupBy(*keys).agg(F.avg("session_minutes").alias("avg_session_time"))
