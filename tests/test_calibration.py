"""Calibrated scores are the observed churn rates of pooled scores."""

from churnlens.operators.calibration import calibrate_scores


def test_pools_falling_rates_and_equal_scores(spark):
    rows = [(1, 0.1, 0), (2, 0.2, 1), (3, 0.3, 0), (4, 0.3, 1), (5, 0.9, 1), (6, None, 1)]
    table = spark.createDataFrame(rows, "user_id long, churn_proba double, churn_true int")
    got = {r["user_id"]: r["calibrated_proba"] for r in calibrate_scores(table).collect()}
    assert got.pop(6) is None
    assert {k: round(v, 9) for k, v in got.items()} == {1: 0.0, 2: 0.666666667, 3: 0.666666667, 4: 0.666666667, 5: 1.0}
    assert calibrate_scores(table.limit(0)).count() == 0
