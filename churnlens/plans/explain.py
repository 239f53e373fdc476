"""Explanations: the highest-risk users and the features driving their scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.forest import score_with_trees
from churnlens.operators.shap import shap_values
from churnlens.operators.trees import Tree


def long_feature_values(users: DataFrame, features: Sequence[str], key: str = "user_id") -> DataFrame:
    """key, feature, value: the wide feature table unpivoted."""
    return users.select(key, *[F.col(f).cast("double").alias(f) for f in features]).unpivot(
        key, list(features), "feature", "value"
    )


def explain_top_users(
    enriched: DataFrame, trees: Sequence[Tree], features: Sequence[str], n: int = 200, top_features: int = 3,
    key: str = "user_id",
) -> DataFrame:
    """rank, user_id, churn_proba, feature_rank, feature, value, shap_value.

    Scores everyone, keeps the top ``n``
    (a top-n, no global sort), and runs the SHAP kernel on those rows only.
    """
    scored = score_with_trees(enriched, list(trees), key)
    top = scored.orderBy(F.col("churn_proba").desc(), F.col(key).asc()).limit(int(n))
    # The rank window runs over the n selected rows only.
    ranked = top.select(
        key, "churn_proba", F.row_number().over(Window.orderBy(F.col("churn_proba").desc(), F.col(key).asc())).cast("int").alias("rank")
    )
    rows = enriched.join(ranked.select(key), key, "left_semi")
    contrib = shap_values(rows, trees, features, key).filter(F.col("feature") != "base")
    w = Window.partitionBy(key).orderBy(F.abs("shap_value").desc(), F.col("feature").asc())
    strongest = contrib.withColumn("feature_rank", F.row_number().over(w).cast("int")).filter(
        F.col("feature_rank") <= top_features
    )
    values = long_feature_values(rows, features, key)
    return (
        strongest.join(values, [key, "feature"], "left")
        .join(ranked, key)
        .select("rank", key, "churn_proba", "feature_rank", "feature", "value", "shap_value")
    )
