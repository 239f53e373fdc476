"""Arithmetic helpers for the derived features and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guard added to every ratio's divisor so an empty divisor gives a large
# finite number instead of an error; kept so results match the model's training.
RATIO_EPSILON = 1e-9


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / (denominator + 1e-9)`` as a double."""
    return numerator.cast("double") / (denominator.cast("double") + F.lit(RATIO_EPSILON))


def sigmoid(margin: Column) -> Column:
    """Logistic function of a log-odds margin."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def nan_to_null(c: Column) -> Column:
    """Turn a NaN double into NULL so it cannot poison averages or comparisons."""
    return F.when(~F.isnan(c), c)
