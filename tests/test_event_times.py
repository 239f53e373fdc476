"""Event times against Python's own calendar."""

import datetime as dt
import re
from itertools import product

from pyspark.sql import functions as F

from churnlens.functions.timeparse import parse_event_time
from churnlens.operators.cleaning import clean_events


def test_event_times_follow_the_calendar_in_every_session_zone(spark):
    # Made up for the test: real and impossible dates and times, with right and wrong endings.
    days = [f"{y}-{m}-{d}" for y, m, d in product(("1582", "1900", "2024"), ("00", "02", "10", "13"), ("00", "05", "29", "31"))]
    texts = [f"{d} {t}{z}" for d, t, z in product(days, ("00:00:00", "02:30:59", "23:60:00", "24:00:00"), ("", " UTC", " utc", "Z", "\n"))]

    def micros(text):
        if not re.fullmatch(r"[\d-]{10} [\d:]{8}( UTC)?", text):
            return None
        try:
            return (dt.datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S") - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        except ValueError:
            return None

    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.unix_micros(parse_event_time(F.col("t"))).alias("m"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert {r["t"]: r["m"] for r in table.collect()} == {t: micros(t) for t in texts}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_cleaning_checks_the_layout_once(spark):
    events = spark.range(3).selectExpr("concat('2024-07-0', id, ' 10:00:00 UTC') AS event_time", "'view' AS event_type", "id AS user_id")
    valid = clean_events(events)
    assert valid.count() == 2  # there is no day 0
    assert valid._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
