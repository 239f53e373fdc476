"""Per-user roll-up of cleaned events into the ten behavioural features.

All per-user measures are one ``groupBy("user_id")`` with conditional
aggregates (partial aggregation absorbs a hot user before the shuffle);
only the owned-session mean needs the session aggregate and one join on
``user_id``. Distinct days, categories and brands are gathered as sets in the
same pass, so events aren't multiplied to count them; a user's sets never
outgrow the calendar and the shop's catalogue. The period end is a scalar computed once and folded in as a
literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.features import recency_sentinel
from churnlens.functions.timeparse import days_between, utc_day
from churnlens.operators.periods import instant_literal, period_end_micros
from churnlens.operators.sessions import owned_session_time, session_table
from churnlens.sources.sinks import materialize

ROLLUP_COLUMNS = (
    "user_id",
    "clicks",
    "purchases",
    "avg_session_time",
    "active_days",
    "days_since_last_visit",
    "account_age_days",
    "avg_order_value",
    "total_spend",
    "n_unique_categories",
    "n_unique_brands",
)


def is_purchase() -> Column:
    """event_type exactly 'purchase' (NULL counts as not a purchase)."""
    return F.col("event_type").eqNullSafe("purchase")


def clicks_agg() -> Column:
    return F.count_if(~is_purchase()).alias("clicks")


def purchases_agg() -> Column:
    return F.count_if(is_purchase()).alias("purchases")


def purchase_price() -> Column:
    return F.when(is_purchase(), F.col("price"))


def avg_order_value_agg() -> Column:
    return F.coalesce(F.avg(purchase_price()), F.lit(0.0)).alias("avg_order_value")


def total_spend_agg() -> Column:
    return F.coalesce(F.sum(purchase_price()), F.lit(0.0)).alias("total_spend")


def _n_distinct(values: Column) -> Column:
    """Exact number of distinct non-NULL values, all of them from a bounded vocabulary."""
    return F.size(F.collect_set(values)).cast("bigint")


def active_days_agg() -> Column:
    return _n_distinct(utc_day(F.col("event_time"))).alias("active_days")


def distinct_or_null(column: str, alias: str) -> Column:
    """Exact distinct non-NULL count, NULL when the user has none."""
    return F.nullif(_n_distinct(F.col(column)), F.lit(0)).alias(alias)


def _per_user(valid_events: DataFrame, *aggs: Column) -> DataFrame:
    return valid_events.groupBy("user_id").agg(*aggs)


def click_counts(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, clicks_agg())


def purchase_counts(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, purchases_agg())


def active_days(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, active_days_agg())


def avg_order_value(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, avg_order_value_agg())


def total_spend(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, total_spend_agg())


def unique_categories(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, distinct_or_null("category_code", "n_unique_categories"))


def unique_brands(valid_events: DataFrame) -> DataFrame:
    return _per_user(valid_events, distinct_or_null("brand", "n_unique_brands"))


def approx_unique_counts(valid_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct counts of categories and brands per user.

    Mergeable sketches of bounded size instead of exact distinct sets, for logs
    where a shuffle of every (user, value) pair is too costly. A sketch starts
    as a short list and grows with what its user meets, so the many users with
    few values take little memory. ``rsd`` is the relative standard deviation of
    a full sketch. NULL where the user has no non-NULL value, as for the exact counts.
    """
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)

    def estimate(column: str) -> Column:
        return F.nullif(F.hll_sketch_estimate(F.hll_sketch_agg(column, size)), F.lit(0))

    return _per_user(
        valid_events,
        estimate("category_code").alias("n_unique_categories"),
        estimate("brand").alias("n_unique_brands"),
    )


def _period_end(valid_events: DataFrame, end_micros: int | None):
    """The given end, or the latest valid time as a literal (one small job)."""
    if end_micros is None:
        end_micros = period_end_micros(valid_events)
    return instant_literal(0 if end_micros is None else end_micros)


def recency_days(valid_events: DataFrame, end_micros: int | None = None) -> DataFrame:
    """user_id, last_event_time, days_since_last_visit (0 stays 0 here)."""
    end = _period_end(valid_events, end_micros)
    last = _per_user(valid_events, F.max("event_time").alias("last_event_time"))
    return last.withColumn("days_since_last_visit", days_between(end, F.col("last_event_time")))


def account_age_days(valid_events: DataFrame, end_micros: int | None = None) -> DataFrame:
    """user_id, first_event_time, account_age_days."""
    end = _period_end(valid_events, end_micros)
    first = _per_user(valid_events, F.min("event_time").alias("first_event_time"))
    return first.withColumn("account_age_days", days_between(end, F.col("first_event_time")))


def avg_session_time(valid_events: DataFrame) -> DataFrame:
    """Mean minutes of owned sessions per user with a valid row; 0 if none."""
    users = valid_events.select("user_id").distinct()
    owned = owned_session_time(session_table(valid_events))
    return users.join(owned, "user_id", "left").select(
        "user_id", F.coalesce("avg_session_time", F.lit(0.0)).alias("avg_session_time")
    )


def user_features(
    valid_events: DataFrame,
    end_micros: int | None = None,
    inactive_days: int | None = 30,
    has_sessions: bool = True,
    by: str | None = None,
    ends: dict | None = None,
) -> DataFrame:
    """The ten-feature user table of one period, or of several at once.

    ``valid_events`` are cleaned events. ``end_micros`` is the as-of
    instant; by default the latest valid time of the period. With ``by``
    (a period column), users are rolled up per (period, user) in the same
    single pass and ``ends`` maps each period to its as-of instant, so
    several periods cost one scan instead of one each. A recency of exactly
    0 becomes ``inactive_days + 1`` (pass None to keep 0). When the source
    had no session column at all, session time and active days are 0, so
    models trained on such exports see the values they were trained with.
    """
    keys = ["user_id"] if by is None else [by, "user_id"]
    per_user = valid_events.groupBy(*keys).agg(
        clicks_agg(),
        purchases_agg(),
        active_days_agg(),
        F.max("event_time").alias("_last"),
        F.min("event_time").alias("_first"),
        avg_order_value_agg(),
        total_spend_agg(),
        distinct_or_null("category_code", "n_unique_categories"),
        distinct_or_null("brand", "n_unique_brands"),
    )
    if has_sessions:
        owned = owned_session_time(session_table(valid_events, by), by)
        per_user = per_user.join(owned, keys, "left")
        session_time = F.coalesce(F.col("avg_session_time"), F.lit(0.0))
        days_active = F.col("active_days")
    else:
        session_time = F.lit(0.0)
        days_active = F.lit(0).cast("bigint")
    if by is None:
        # One small aggregation over the event times, as a job of its own.
        if end_micros is None:
            end_micros = period_end_micros(valid_events)
        end = instant_literal(0 if end_micros is None else end_micros)
    else:
        if ends is None:
            # A period ends with the last event of its users, so the stored roll-up tells it without another pass over the log.
            per_user = materialize(per_user, "rollup")
            latest = F.max(F.unix_micros("_last")).alias("m")
            ends = {r[by]: r["m"] for r in per_user.groupBy(by).agg(latest).collect()}
        pairs = [x for k, v in sorted(ends.items()) if v is not None for x in (F.lit(k), F.lit(int(v)))]
        end = F.timestamp_micros(F.create_map(*pairs)[F.col(by)]) if pairs else F.lit(None).cast("timestamp")
    recency = recency_sentinel(days_between(end, F.col("_last")), inactive_days)
    return per_user.select(
        *keys,
        "clicks",
        "purchases",
        session_time.alias("avg_session_time"),
        days_active.alias("active_days"),
        recency.alias("days_since_last_visit"),
        days_between(end, F.col("_first")).alias("account_age_days"),
        "avg_order_value",
        "total_spend",
        "n_unique_categories",
        "n_unique_brands",
    )


# Counts and measures that default to 0 for a user without such events; the
# two distinct counts stay NULL, meaning "none seen".
ZERO_DEFAULTS = ("clicks", "purchases", "avg_session_time", "active_days", "avg_order_value", "total_spend")


def fill_feature_defaults(users: DataFrame) -> DataFrame:
    """NULL counts and measures become 0; distinct counts keep their NULLs."""
    return users.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast(users.schema[c].dataType).alias(c) if c in ZERO_DEFAULTS else F.col(c)
          for c in users.columns]
    )


def apply_recency_sentinel(users: DataFrame, inactive_days: int | None = 30) -> DataFrame:
    """Table form of the recency rule: exactly 0 days becomes inactive_days + 1."""
    return users.withColumn(
        "days_since_last_visit", recency_sentinel(F.col("days_since_last_visit"), inactive_days)
    )
