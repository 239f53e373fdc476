"""Streaming per-user roll-up and session table of the history period.

One stateful aggregation keeps every fact the roll-up needs, keyed by fact
kind: per-user counters and first/last times, the (user, day), (user,
category) and (user, brand) pairs behind the distinct counts, and each
session's first/last time and owner. Late or repeated rows simply update
the state. The final tables are plain batch aggregations over the stored
latest facts.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.features import recency_sentinel
from churnlens.functions.timeparse import days_between, minutes_between, parse_event_time, utc_day
from churnlens.operators.rollup import is_purchase
from churnlens.sources.sinks import write_table
from churnlens.streaming.common import batch_writer, latest_versions, read_event_stream, run_to_completion

KEYS = ["kind", "uid", "txt", "day"]
VALUES = ["n", "purchases", "spend", "n_priced", "first_time", "last_time", "owner"]
USER_KINDS = ("user", "day", "cat", "brand", "session")
SESSION_KINDS = ("session",)


def _fact(kind: str, uid, txt, day):
    return F.struct(
        F.lit(kind).alias("kind"),
        uid.cast("bigint").alias("uid"),
        txt.cast("string").alias("txt"),
        day.cast("bigint").alias("day"),
    )


def _facts(valid: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Explode each valid row into the keyed facts it contributes to."""
    none = F.lit(None)
    user = F.col("user_id")
    options = {
        "user": _fact("user", user, none, none),
        "day": _fact("day", user, none, utc_day(F.col("event_time"))),
        "cat": F.when(F.col("category_code").isNotNull(), _fact("cat", user, F.col("category_code"), none)),
        "brand": F.when(F.col("brand").isNotNull(), _fact("brand", user, F.col("brand"), none)),
        "session": F.when(F.col("user_session").isNotNull(), _fact("session", none, F.col("user_session"), none)),
    }
    keys = F.filter(F.array(*[options[k] for k in kinds]), lambda x: x.isNotNull())
    return valid.select("*", F.explode(keys).alias("k")).select(
        "k.kind", "k.uid", "k.txt", "k.day", "event_time", "event_type", "price", "user_id"
    )


def start_fact_stream(
    spark: SparkSession,
    source: str,
    files: Sequence[str],
    checkpoint_dir: str,
    changes_dir: str,
    kinds: Sequence[str] = USER_KINDS,
    max_files_per_trigger: int | None = None,
):
    """Start (or resume) the stateful fact aggregation as an available-now query."""
    stream = read_event_stream(spark, source, max_files_per_trigger)
    rows = stream.filter(F.col("source_file").isin(list(files))).withColumn(
        "event_time", parse_event_time(F.col("event_time"))
    ).filter(F.col("event_time").isNotNull())
    rows = rows.withColumn("price", F.when(~F.isnan("price"), F.col("price")))
    facts = _facts(rows, kinds)
    price = F.when(is_purchase(), F.col("price"))
    agg = facts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_purchase()).alias("purchases"),
        F.sum(price).alias("spend"),
        F.count(price).alias("n_priced"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min_by("user_id", F.struct("event_time", "user_id")).alias("owner"),
    )
    return (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(changes_dir))
        .trigger(availableNow=True)
        .start()
    )


def current_facts(spark: SparkSession, changes_dir: str) -> DataFrame:
    return latest_versions(spark, changes_dir, KEYS, VALUES)


def sessions_from_facts(facts: DataFrame) -> DataFrame:
    """user_session, owner_user_id, session_minutes."""
    return facts.filter(F.col("kind") == "session").select(
        F.col("txt").alias("user_session"),
        F.col("owner").alias("owner_user_id"),
        minutes_between(F.col("last_time"), F.col("first_time")).alias("session_minutes"),
    )


def users_from_facts(facts: DataFrame, inactive_days: int | None = 30) -> DataFrame:
    """The ten-feature user table from the stored facts (batch plan)."""
    users = facts.filter(F.col("kind") == "user").select(
        F.col("uid").alias("user_id"),
        (F.col("n") - F.col("purchases")).alias("clicks"),
        "purchases",
        F.coalesce(F.try_divide(F.col("spend"), F.col("n_priced")), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("spend"), F.lit(0.0)).alias("total_spend"),
        "first_time",
        "last_time",
    )
    end = users.agg(F.max("last_time").alias("end")).first()["end"]
    pairs = facts.filter(F.col("kind").isin("day", "cat", "brand")).groupBy(F.col("uid").alias("user_id")).agg(
        F.count_if(F.col("kind") == "day").alias("active_days"),
        F.nullif(F.count_if(F.col("kind") == "cat"), F.lit(0)).alias("n_unique_categories"),
        F.nullif(F.count_if(F.col("kind") == "brand"), F.lit(0)).alias("n_unique_brands"),
    )
    owned = sessions_from_facts(facts).groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.avg("session_minutes").alias("avg_session_time")
    )
    recency = recency_sentinel(days_between(F.lit(end), F.col("last_time")), inactive_days)
    return (
        users.join(pairs, "user_id", "left")
        .join(owned, "user_id", "left")
        .select(
            "user_id",
            "clicks",
            "purchases",
            F.coalesce("avg_session_time", F.lit(0.0)).alias("avg_session_time"),
            F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
            recency.alias("days_since_last_visit"),
            days_between(F.lit(end), F.col("first_time")).alias("account_age_days"),
            "avg_order_value",
            "total_spend",
            "n_unique_categories",
            "n_unique_brands",
        )
    )


def stream_user_features(
    spark: SparkSession, source: str, files: Sequence[str], state_dir: str, inactive_days: int | None = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every available event file, then store and return the current user table.

    Each run stores its table in ``state_dir/user_table/as_of=<microseconds>``;
    tables of earlier runs stay readable.
    """
    query = start_fact_stream(
        spark, source, files, f"{state_dir}/checkpoint", f"{state_dir}/changes", USER_KINDS, max_files_per_trigger
    )
    run_to_completion(query)
    users = users_from_facts(current_facts(spark, f"{state_dir}/changes"), inactive_days)
    return write_table(users, f"{state_dir}/user_table/as_of={time.time_ns() // 1000}")


def stream_session_durations(
    spark: SparkSession, source: str, files: Sequence[str], state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every available event file, then return the current session table."""
    query = start_fact_stream(
        spark, source, files, f"{state_dir}/checkpoint", f"{state_dir}/changes", SESSION_KINDS, max_files_per_trigger
    )
    run_to_completion(query)
    return sessions_from_facts(current_facts(spark, f"{state_dir}/changes"))
