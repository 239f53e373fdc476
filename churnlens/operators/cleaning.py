"""Cleaning of the raw event log: typed valid rows, and the rows set aside.

``clean_events`` and ``quarantine_bad_events`` split the input exactly: every
input row lands in one of the two, once per stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.timeparse import bad_time_reason, parse_event_time, read_valid_time
from churnlens.sources.events import RAW_EVENT_SCHEMA, conform_events, require_event_columns


def clean_events(events: DataFrame) -> DataFrame:
    """Rows whose event_time names a real UTC instant, with that instant as
    ``event_time`` (a timestamp), NaN prices as NULL and all else unchanged."""
    time = F.col("event_time")
    # The layout is checked once, by the filter; what passes it only needs reading.
    return conform_events(events).filter(parse_event_time(time).isNotNull()).withColumn("event_time", read_valid_time(time))


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """Rows that cleaning drops, columns unchanged, plus ``reason``:
    'null_time' for a NULL time, 'bad_time' for text that is not a real time."""
    require_event_columns(events)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in events.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in RAW_EVENT_SCHEMA.fields
    ]
    out = events.select(*cols).withColumn("reason", bad_time_reason(F.col("event_time")))
    return out.filter(F.col("reason").isNotNull())
