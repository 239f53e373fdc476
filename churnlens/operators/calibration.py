"""Calibration of churn scores against observed churn."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate_scores(predictions: DataFrame) -> DataFrame:
    """user_id, churn_proba, calibrated_proba: the least-squares non-decreasing
    fit of ``churn_true`` on ``churn_proba``.

    Equal scores are merged into one weighted point before the fit. Users
    without a score get NULL; users without an outcome don't shape the fit.
    """
    points = (
        predictions.filter(F.col("churn_proba").isNotNull() & F.col("churn_true").isNotNull())
        .groupBy("churn_proba")
        .agg(F.avg(F.col("churn_true").cast("double")).alias("rate"), F.count(F.lit(1)).cast("double").alias("users"))
    )
    keep = predictions.select("user_id", "churn_proba")
    if points.isEmpty():
        return keep.withColumn("calibrated_proba", F.lit(None).cast("double"))
    model = IsotonicRegression(
        featuresCol="churn_proba", labelCol="rate", weightCol="users", predictionCol="calibrated_proba"
    ).fit(points)
    scored = model.transform(keep.filter(F.col("churn_proba").isNotNull()))
    unscored = keep.filter(F.col("churn_proba").isNull()).withColumn("calibrated_proba", F.lit(None).cast("double"))
    return scored.select("user_id", "churn_proba", "calibrated_proba").unionByName(unscored)
