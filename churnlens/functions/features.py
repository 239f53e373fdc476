"""Column builders for the derived churn features.

Each takes the base columns as Columns and returns one derived column, so
the enrichment step is a single projection that stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions.arith import ratio

# Cutoff (strict) on the mean order value for the high-value flag.
HIGH_VALUE_CUTOFF = 50.0

# Right-closed recency bins: (-1, 7] recent, (7, 30] medium, (30, 999999] long.
RECENCY_BINS = (("recent", -1.0, 7.0), ("medium", 7.0, 30.0), ("long", 30.0, 999999.0))


def recency_sentinel(days: Column, inactive_days: int | None = 30) -> Column:
    """A recency of exactly 0 becomes ``inactive_days + 1`` (None keeps 0)."""
    if inactive_days is None:
        return days
    return F.when(days == 0, F.lit(float(inactive_days + 1))).otherwise(days)


def recency_bin(days: Column) -> Column:
    """'recent', 'medium', 'long' or NULL outside every bin."""
    expr = None
    for name, lo, hi in RECENCY_BINS:
        cond = (days > F.lit(lo)) & (days <= F.lit(hi))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def one_hot_recency(binned: Column) -> list[Column]:
    """days_bin_recent, days_bin_medium, days_bin_long as 0/1; NULL gives all 0."""
    return [binned.eqNullSafe(name).cast("int").alias(f"days_bin_{name}") for name, _, _ in RECENCY_BINS]


def is_buyer(purchases: Column) -> Column:
    return F.when(purchases > 0, 1).otherwise(0).cast("int")


def high_value_user(order_value: Column, cutoff: float = HIGH_VALUE_CUTOFF) -> Column:
    return F.when(order_value > F.lit(cutoff), 1).otherwise(0).cast("int")


def conversion_rate(purchases: Column, clicks: Column) -> Column:
    return ratio(purchases, clicks + 1)


def engagement(clicks: Column, session_time: Column) -> Column:
    return (clicks * session_time).cast("double")


def clicks_per_time(clicks: Column, session_time: Column) -> Column:
    return ratio(clicks, session_time + 1)


def order_value_per_time(order_value: Column, session_time: Column) -> Column:
    return ratio(order_value, session_time + 1)


def spend_per_day(spend: Column, active_days: Column) -> Column:
    return ratio(spend, active_days + 1)


def purchases_per_day(purchases: Column, active_days: Column) -> Column:
    return ratio(purchases, active_days + 1)


def label_rule(purchases: Column, recency: Column, clicks: Column, session_time: Column) -> Column:
    """(no purchases and recency > 30) or (clicks < 5 and session time < 2), as 0/1."""
    rule = ((purchases == 0) & (recency > 30)) | ((clicks < 5) & (session_time < 2))
    return F.coalesce(rule, F.lit(False)).cast("int")
