"""Periods of the event log and their as-of instants.

Periods go by export file, as the exports are delivered: a row counts in
the period of the file it was loaded from, even when its time is late.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_end_micros(valid_events: DataFrame) -> int | None:
    """Latest valid event instant, as microseconds since the epoch (one row
    of one aggregate reaches the driver)."""
    row = valid_events.agg(F.max(F.unix_micros("event_time")).alias("m")).first()
    return None if row["m"] is None else int(row["m"])


def instant_literal(micros: int) -> Column:
    """Timestamp literal from epoch microseconds (time-zone free)."""
    return F.timestamp_micros(F.lit(int(micros)))


def period_label(periods: Mapping[str, Sequence[str]]) -> Column:
    """Name of the period of a row's source_file, or NULL if none."""
    expr = None
    for name, files in periods.items():
        cond = F.col("source_file").isin(list(files))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def period_ends(valid_events: DataFrame, periods: Mapping[str, Sequence[str]]) -> DataFrame:
    """One row per period: its latest valid time and its valid row count.

    One scan and one tiny aggregation for all periods together.
    """
    labelled = valid_events.select(period_label(periods).alias("period"), "event_time")
    return (
        labelled.filter(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.max("event_time").alias("period_end"), F.count(F.lit(1)).alias("n_rows"))
    )
