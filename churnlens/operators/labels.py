"""Churn labels, the active cohort and class counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.features import label_rule



def active_cohort(users: DataFrame, window_days: float | None = 14) -> DataFrame:
    """Users seen within the last ``window_days`` of the period (None keeps all)."""
    if window_days is None:
        return users
    return users.filter(F.col("days_since_last_visit") <= F.lit(float(window_days)))


def returned_users(later_events: DataFrame) -> DataFrame:
    """Distinct user_ids with any row in the later period, valid time or not."""
    return later_events.select("user_id").distinct()


def label_by_absence(users: DataFrame, later_events: DataFrame) -> DataFrame:
    """Append ``churn``: 1 when the user has no row at all in ``later_events``.

    The later period's rows are not cleaned: a row with a bad time still
    counts as a return. Distinct later users are joined by key (a shuffle
    join, or a broadcast when adaptive execution measures that side small).
    """
    seen = returned_users(later_events).withColumn("_returned", F.lit(1))
    return users.join(seen, "user_id", "left").withColumn(
        "churn", F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int")
    ).drop("_returned")


def label_by_inactivity(users: DataFrame, threshold: float = 30) -> DataFrame:
    """Append ``churn`` = days_since_last_visit > threshold, and the label source."""
    return users.withColumn(
        "churn", (F.col("days_since_last_visit") > F.lit(float(threshold))).cast("int")
    ).withColumn("labels_source", F.lit(inactivity_source(threshold)))


def inactivity_source(threshold: float) -> str:
    """How reports name labels made by :func:`label_by_inactivity`."""
    return f"synthetic_inactive_days>{threshold:g}"


def label_by_rule(users: DataFrame) -> DataFrame:
    """Append a rule label: (no purchases and recency > 30) or
    (clicks < 5 and session time < 2), comparisons strict."""
    return users.withColumn(
        "churn",
        label_rule(F.col("purchases"), F.col("days_since_last_visit"), F.col("clicks"), F.col("avg_session_time")),
    )


def class_balance(labelled: DataFrame) -> DataFrame:
    """n_pos, n_neg and the positive-class weight n_neg / max(n_pos, 1)."""
    return labelled.agg(
        F.count_if(F.col("churn") == 1).alias("n_pos"),
        F.count_if(F.col("churn") == 0).alias("n_neg"),
    ).withColumn(
        "pos_weight", F.col("n_neg").cast("double") / F.greatest(F.col("n_pos"), F.lit(1)).cast("double")
    )
