"""Aligning a user table to a model's saved feature order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_features(users: DataFrame, feature_order: Sequence[str], key: str | None = "user_id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """key, then exactly ``feature_order``: a missing feature is 0 in every
    row, present ones keep their values (NULLs included), extras are dropped."""
    cols = [] if key is None else [F.col(key)]
    for name in feature_order:
        cols.append(F.col(name) if name in users.columns else F.lit(0).alias(name))
    cols.extend(F.col(c) for c in keep if c in users.columns)
    return users.select(*cols)


def missing_features(users: DataFrame, feature_order: Sequence[str]) -> list[str]:
    return [c for c in feature_order if c not in users.columns]
