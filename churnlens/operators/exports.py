"""Quality figures of the monthly exports, looked at before training on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.timeparse import bad_time_reason, parse_event_time

#: Event types that the shop logs.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

_MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def row_digest(rows: DataFrame) -> Column:
    """The first 128 bits of a SHA-256 over every column; NULLs equal each other, as do NaNs and both zeros."""
    parts = []
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)
        text = value.cast("string")
        # With its length before it, no value runs into the next.
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def export_quality_report(events: DataFrame) -> DataFrame:
    """One row per export: its size, odd times, repeats, and missing or unknown values.

    Repeated rows are found by a 128-bit digest of all their columns, so that
    rows needn't be moved whole. ``off_month_rows`` is NULL for a file whose name
    isn't of the form ``2024-Jul.csv``.
    """
    reason = bad_time_reason(F.col("event_time"))
    time = parse_event_time(F.col("event_time"))
    named = F.regexp_extract("source_file", rf"^([0-9]{{4}})-({'|'.join(_MONTHS)})\.csv\z", 2)
    number = F.array_position(F.array(*map(F.lit, _MONTHS)), named)
    month = F.when(named != "", F.concat(F.substring("source_file", 1, 4), F.lit("-"), F.lpad(number.cast("string"), 2, "0")))

    def rows_where(condition: Column) -> Column:
        return F.count_if(condition)

    # Distinct values are counted apart from the rest, as they alone need a shuffle of many rows.
    digests = events.select("source_file", row_digest(events).alias("digest")).distinct().groupBy("source_file").agg(F.count("*").alias("n_distinct"))
    users = events.select("source_file", "user_id").distinct().groupBy("source_file").agg(F.count("user_id").alias("n_users"))
    found = events.withColumn("_month", month).groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        rows_where(reason == "null_time").alias("null_times"),
        rows_where(reason == "bad_time").alias("bad_times"),
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        # The text of a valid time begins with its UTC year and month.
        F.when(F.max("_month").isNotNull(), rows_where(time.isNotNull() & (F.substring("event_time", 1, 7) != F.col("_month")))).alias(
            "off_month_rows"
        ),
        rows_where(F.col("user_session").isNull()).alias("null_sessions"),
        rows_where(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))).alias("unknown_types"),
        rows_where((F.col("event_type") == "purchase") & (F.col("price").isNull() | F.isnan("price"))).alias("unpriced_purchases"),
    )
    for part in (digests, users):
        part = part.withColumnRenamed("source_file", "_file")
        found = found.join(F.broadcast(part), F.col("source_file").eqNullSafe(F.col("_file"))).drop("_file")
    return found.select(
        "source_file", "n_rows", "n_users", "null_times", "bad_times", "first_time", "last_time", "off_month_rows",
        (F.col("n_rows") - F.col("n_distinct")).alias("repeated_rows"), "null_sessions", "unknown_types", "unpriced_purchases",
    )
