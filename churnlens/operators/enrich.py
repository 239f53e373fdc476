"""Derived model features, recency bins and upper-quantile clipping.

Derived columns use unclipped inputs; clipping is applied last, each
column capped at its own exact upper quantile (or at caps learned on
another table, for example the training cohort).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.config import CLIPPED_COLUMNS, FEATURE_COLUMNS
from churnlens.functions import features as FX
from churnlens.functions.features import recency_bin
from churnlens.operators.order_stats import exact_quantiles

def _num(users: DataFrame, name: str) -> Column:
    """A base column, or 0 when the table lacks it."""
    return F.col(name) if name in users.columns else F.lit(0)


def derive_features(users: DataFrame) -> DataFrame:
    """Add the flags, ratios and one-hot recency bins (from unclipped values)."""
    clicks = _num(users, "clicks")
    purchases = _num(users, "purchases")
    session = _num(users, "avg_session_time")
    order_value = _num(users, "avg_order_value")
    spend = _num(users, "total_spend")
    days = _num(users, "active_days")
    if "days_since_last_visit" in users.columns:
        binned = recency_bin(F.col("days_since_last_visit"))
    else:
        binned = F.lit("recent")
    return users.select(
        "*",
        FX.is_buyer(purchases).alias("is_buyer"),
        FX.high_value_user(order_value).alias("high_value_user"),
        FX.conversion_rate(purchases, clicks).alias("conversion_rate"),
        FX.engagement(clicks, session).alias("engagement"),
        FX.clicks_per_time(clicks, session).alias("clicks_per_time"),
        FX.order_value_per_time(order_value, session).alias("order_value_per_time"),
        FX.spend_per_day(spend, days).alias("spend_per_day"),
        FX.purchases_per_day(purchases, days).alias("purchases_per_day"),
        *FX.one_hot_recency(binned),
    )


def clip_caps(
    users: DataFrame, q: float = 0.99, columns: Sequence[str] = CLIPPED_COLUMNS
) -> dict[str, tuple[float | None, int]]:
    """Exact ``q`` quantile and non-NULL count of each present column."""
    present = [c for c in columns if c in users.columns]
    return exact_quantiles(users, present, q)


def caps_table(spark, caps: Mapping[str, tuple[float | None, int]]) -> DataFrame:
    """column_name, cap, n_values as a DataFrame (one row per clipped column)."""
    rows = [(name, None if cap is None else float(cap), int(n)) for name, (cap, n) in caps.items()]
    return spark.createDataFrame(rows, "column_name string, cap double, n_values bigint")


def apply_caps(users: DataFrame, caps: Mapping[str, float | None]) -> DataFrame:
    """Cap each listed column above; values are doubles, NULL stays NULL."""
    cols = []
    for name in users.columns:
        if name in caps:
            c = F.col(name).cast("double")
            cap = caps[name]
            if cap is not None:
                c = F.when(c > F.lit(float(cap)), F.lit(float(cap))).otherwise(c)
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return users.select(*cols)


def enrich_features(
    users: DataFrame,
    clip_q: float = 0.99,
    caps: Mapping[str, float | None] | None = None,
) -> tuple[DataFrame, dict[str, float | None]]:
    """The 21 model features of each user, then clipping.

    Caps are learned on ``users`` itself unless given. Returns the enriched
    table (user_id, the 21 features in training order, then churn if
    present) and the caps used.
    """
    derived = derive_features(users)
    if caps is None:
        learned = clip_caps(derived, clip_q)
        caps = {name: cap for name, (cap, _n) in learned.items()}
    clipped = apply_caps(derived, caps)
    ordered = ["user_id", *[c for c in FEATURE_COLUMNS if c in clipped.columns]]
    extra = [c for c in ("churn",) if c in clipped.columns]
    return clipped.select(*ordered, *extra), dict(caps)


def approx_caps(
    users: DataFrame, q: float = 0.99, columns: Sequence[str] = CLIPPED_COLUMNS, accuracy: int = 10_000
) -> DataFrame:
    """column_name, cap, n_values with caps from ``percentile_approx``.

    One aggregation of fixed-size, mergeable sketches: the cap's rank is
    within n/accuracy of the exact quantile's rank. Counts are exact.
    """
    present = [c for c in columns if c in users.columns]
    row = users.agg(
        *[F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(f"q{i}") for i, c in enumerate(present)],
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(present)],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"q{i}").alias("cap"), F.col(f"n{i}").alias("n_values"))
                for i, c in enumerate(present)
            ]
        )
    )
    return row.select(stacked.alias("s")).select("s.column_name", "s.cap", "s.n_values")
