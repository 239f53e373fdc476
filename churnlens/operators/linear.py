"""Fitting a ridge logistic model by Newton's method, and scoring with a stored one."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.arith import sigmoid


def load_logit(weights: DataFrame) -> tuple[float, list[tuple[str, float, float | None]]]:
    """Intercept and (feature, weight, fill_value) in position order.

    The model table has one row per feature (fixed size), so collecting it
    is bounded.
    """
    rows = sorted(weights.collect(), key=lambda r: r["position"])
    intercept = 0.0
    coefs = []
    for r in rows:
        if r["position"] == 0 or r["feature"] == "intercept":
            intercept = float(r["weight"])
        else:
            fill = r["fill_value"]
            coefs.append((r["feature"], float(r["weight"]), None if fill is None else float(fill)))
    return intercept, coefs


def feature_order(weights: DataFrame) -> list[str]:
    """The model's features in training order (positions 1..n)."""
    return [f for f, _, _ in load_logit(weights)[1]]


def score_with_logit(users: DataFrame, weights: DataFrame, key: str = "user_id") -> DataFrame:
    """key, margin, churn_proba; a NULL feature takes its fill value."""
    intercept, coefs = load_logit(weights)
    terms = []
    for name, w, fill in coefs:
        x = F.col(name).cast("double") if name in users.columns else F.lit(0.0)
        if fill is not None:
            x = F.coalesce(x, F.lit(fill))
        terms.append(F.lit(w) * x)
    margin = reduce(lambda a, b: a + b, terms, F.lit(intercept))
    return users.select(key, margin.alias("margin")).withColumn("churn_proba", sigmoid(F.col("margin")))


def _newton_sums(x: np.ndarray, y: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Loss, gradient and curvature matrix of some rows, as one vector."""
    x = np.column_stack([np.ones(len(x)), x])
    margin = x @ beta
    p = 1 / (1 + np.exp(-margin))
    loss = np.logaddexp(0, margin).sum() - margin @ y
    return np.concatenate([[loss], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])


def fit_ridge_logistic(
    rows: DataFrame, features: Sequence[str], label: str = "churn", c: float = 1.0, max_steps: int = 200
) -> np.ndarray:
    """Intercept and weights that minimise ``0.5 * sum(w**2) + c * sum(log-loss)``.

    The intercept is free of the penalty. ``features`` must hold no NULLs and
    ``rows`` should be stored, as each step passes over them once: tasks add up
    a matrix with one row and column per coefficient, and only its total reaches
    the driver. A step that doesn't lower the loss is halved. With a single
    class there is no finite intercept; the fit then ends after ``max_steps``.
    """
    features, size = list(features), len(features) + 1
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def sums(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + size + size * size)
            for batch in batches:
                *x, y = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
                total += _newton_sums(np.column_stack(x), y, beta)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["i", "v"])

        inputs = rows.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias(label))
        merged = inputs.mapInArrow(part, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        total = np.zeros(1 + size + size * size)
        for row in merged:
            total[row["i"]] = row["v"]
        ridge = np.concatenate([[0.0], beta[1:]])
        curvature = c * total[1 + size :].reshape(size, size) + np.diag([0.0] + [1.0] * len(features))
        return c * total[0] + 0.5 * ridge @ ridge, c * total[1 : 1 + size] + ridge, curvature

    beta = np.zeros(size)
    loss, gradient, curvature = sums(beta)
    step = None
    for _ in range(max_steps):
        if step is None:
            # Features differ by many orders of magnitude: solve in units of their own curvature.
            unit = 1 / np.sqrt(np.maximum(np.diag(curvature), 1e-12))
            step = unit * np.linalg.lstsq(curvature * np.outer(unit, unit), unit * gradient, rcond=1e-15)[0]
            promised = float(gradient @ step)
        new = sums(beta - step)
        if not new[0] <= loss + 1e-9 * (1 + abs(loss)):
            step = step / 2
            continue
        beta, (loss, gradient, curvature), step = beta - step, new, None
        if promised < 1e-12:
            break
    return beta
