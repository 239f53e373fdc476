"""Metrics on a hand-computed example, one-class input and the bucketed path."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import metrics as M
from churnlens.operators import ordering

EXAMPLE = [(1, 0.9, 1), (2, 0.8, 0), (3, 0.8, 1), (4, 0.6, 1), (5, 0.3, 0), (6, 0.1, 0)]
SCHEMA = "user_id long, churn_proba double, churn_true int"


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(EXAMPLE, SCHEMA)


def check_example(scored):
    assert M.roc_auc(scored).first()["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert M.average_precision(scored).first()["average_precision"] == pytest.approx(0.805556, abs=1e-6)
    assert M.f1_at_threshold(scored, 0.30).first()["f1"] == pytest.approx(0.75)
    best = M.best_threshold(M.threshold_sweep(scored)).first()
    assert best["best_thr"] == pytest.approx(0.35) and best["f1"] == pytest.approx(0.857143, abs=1e-6)
    areas = M.curve_areas(scored).first()
    assert areas["roc_area"] == pytest.approx(0.833333, abs=1e-6)
    assert areas["pr_area"] == pytest.approx(0.847222, abs=1e-6)
    roc = [(r["point"], r["threshold"]) for r in M.roc_curve(scored).orderBy("point").collect()]
    assert roc == [(0, float("inf")), (1, 0.9), (2, 0.8), (3, 0.6), (4, 0.1)]
    pr = M.pr_curve(scored).orderBy("point").collect()
    assert len(pr) == 6 and pr[-1]["threshold"] is None and pr[-1]["precision"] == 1.0


def test_example(scored):
    check_example(scored)


def test_example_with_many_buckets(scored, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BUCKET", 2)
    monkeypatch.setattr(M, "running_sums", lambda df, c, s, descending=True: ordering.running_sums(df, c, s, descending, 2))
    check_example(scored)


def test_one_class(scored):
    zero = scored.withColumn("churn_true", F.lit(0))
    row = M.holdout_metrics(zero, 0.1, "future").first()
    assert row["roc_auc"] is None and row["pr_auc"] == 0.0 and row["f1"] == 0.0
    assert M.roc_auc_binned(zero).first()["roc_auc"] is None


def test_binned_auc_close_to_exact(spark):
    import random

    rnd = random.Random(7)
    rows = [(i, round(rnd.random(), 3), int(rnd.random() < 0.3)) for i in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    exact = M.roc_auc(df).first()["roc_auc"]
    approx = M.roc_auc_binned(df).first()["roc_auc"]
    assert abs(exact - approx) <= 0.01


def test_top_at_risk_breaks_ties_by_user(scored):
    top = M.top_at_risk(scored, 3).collect()
    assert [(r["rank"], r["user_id"]) for r in top] == [(1, 1), (2, 2), (3, 3)]
