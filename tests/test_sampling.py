"""Exact counts of label noise, stratified splits and samples, independent of partitioning."""

import pytest

from churnlens.operators.order_stats import exact_quantiles
from churnlens.operators.sampling import flip_labels, sample_users, split_quotas, stratified_split


def users(spark, n, pos):
    return spark.createDataFrame([(i * 7919 + 3, 1 if i < pos else 0) for i in range(n)], "user_id long, churn int")


@pytest.mark.parametrize("pct,expected", [(0.02, 2), (0.0, 0), (0.6, 0)])
def test_flip_counts(spark, pct, expected):
    df = users(spark, 149, 40)
    out = flip_labels(df, pct, 42)
    assert out.filter("flipped = 1").count() == expected


def test_flip_independent_of_partitioning(spark):
    df = users(spark, 500, 100)
    a = {r["user_id"] for r in flip_labels(df.repartition(1), 0.02, 42).filter("flipped = 1").collect()}
    b = {r["user_id"] for r in flip_labels(df.repartition(7), 0.02, 42).filter("flipped = 1").collect()}
    assert a == b and len(a) == 10


def test_flipped_labels_are_inverted(spark):
    df = users(spark, 300, 100)
    out = flip_labels(df, 0.1, 1).join(df.withColumnRenamed("churn", "orig"), "user_id")
    assert out.filter("flipped = 1 AND churn = orig").count() == 0
    assert out.filter("flipped = 0 AND churn != orig").count() == 0


def test_split_quotas():
    assert split_quotas({0: 70, 1: 30}, 0.2) == {0: 14, 1: 6}


def test_split_is_exact_disjoint_and_stable(spark):
    df = users(spark, 100, 30)
    a = stratified_split(df.repartition(3), 0.2, 42)
    counts = {(r["split"], r["churn"]): r["count"] for r in a.groupBy("split", "churn").count().collect()}
    assert counts[("holdout", 0)] == 14 and counts[("holdout", 1)] == 6
    assert a.count() == 100
    b = stratified_split(df.repartition(5), 0.2, 42)
    ha = {r["user_id"] for r in a.filter("split = 'holdout'").collect()}
    hb = {r["user_id"] for r in b.filter("split = 'holdout'").collect()}
    assert ha == hb


def test_sample_size(spark):
    df = users(spark, 50, 10)
    assert sample_users(df, 20, 42).count() == 20
    assert sample_users(df, 200, 42).count() == 50


def test_exact_quantiles_against_sorting(spark):
    import random

    rnd = random.Random(3)
    # Made-up values for the test: repeated values, NULLs and a heavy tie.
    vals = [rnd.random() * 100 for _ in range(5000)] + [5.0] * 2000 + [None] * 50
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    clean = sorted(v for v in vals if v is not None)
    for q in (0.5, 0.99, 0.01, 1.0, 0.0):
        pos = q * (len(clean) - 1)
        lo = int(pos)
        hi = min(lo + 1, len(clean) - 1)
        expected = clean[lo] + (clean[hi] - clean[lo]) * (pos - lo)
        got, n = exact_quantiles(df, ["x"], q)["x"]
        assert n == len(clean)
        assert got == pytest.approx(expected, rel=1e-12)


def test_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], 0.5)["x"][0] == 2.5
    assert exact_quantiles(df, ["x"], 0.99)["x"][0] == pytest.approx(9.79)


def test_sample_independent_of_partitioning(spark):
    df = users(spark, 300, 60)
    a = {r["user_id"] for r in sample_users(df.repartition(1), 40, 42).collect()}
    b = {r["user_id"] for r in sample_users(df.repartition(6), 40, 42).collect()}
    assert a == b and len(a) == 40
    rows = sample_users(df, 40, 42)
    assert rows.columns == df.columns
    assert rows.exceptAll(df).count() == 0
