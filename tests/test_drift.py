"""Population stability index against a direct pandas computation."""

import math
import random

import pytest


def test_deciles_collect_thin_slices_only(spark, monkeypatch):
    """However many rows there are, only the surroundings of each wanted rank reach the driver."""
    from pyspark.sql import functions as F

    from churnlens.operators.order_stats import order_statistics

    collected = []
    frame = type(spark.range(1))
    collect = frame.collect

    def counting(df):
        rows = collect(df)
        collected.append(len(rows))
        return rows

    monkeypatch.setattr(frame, "collect", counting)
    n = 300_000
    ranks = [n * i // 10 for i in range(1, 10)]
    # The second series is aimed badly on purpose.
    series = {"good": F.col("id"), "bad": -F.col("id")}
    counts, values = order_statistics(
        spark.range(n), series, {"good": [i / 10 for i in range(1, 10)], "bad": 0.5}, lambda _name, _n: ranks
    )
    assert counts == {"good": n, "bad": n}
    assert values["good"] == {r: r for r in ranks}
    assert values["bad"] == {r: r - n + 1 for r in ranks}
    assert max(collected) < n // 100
