"""Exact, repeatable random choices: label noise, stratified split, sampling.

Rows are chosen by a 64-bit hash of (salt, seed, key), so the choice repeats
for a seed and never depends on how the data is partitioned. "The k rows
with the smallest hash" is found with an exact order statistic (see
:mod:`churnlens.operators.order_stats`) instead of a global sort, so counts
are exact at any scale.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.hashing import hash_key
from churnlens.operators.order_stats import order_statistics

_FLIP_SALT = "flip"
_SPLIT_SALT = "split"
_SAMPLE_SALT = "sample"


def _choose_smallest(df: DataFrame, hcol: str, key: str, quotas: dict, class_col: str | None, share: float):
    """Boolean column: row is among the ``quotas[c]`` smallest (hash, key) of its class.

    ``share`` is the rough fraction of each class chosen, used to aim the
    quantile sketch. The per-class hash thresholds are exact order
    statistics; hash ties at a threshold are resolved by the smallest key.
    """
    classes = [c for c, q in quotas.items() if q > 0]
    if not classes:
        return F.lit(False)

    def in_class(c):
        return F.lit(True) if class_col is None else F.col(class_col).eqNullSafe(F.lit(c))

    names = {str(c): c for c in classes}
    series = {name: F.when(in_class(c), F.col(hcol)) for name, c in names.items()}
    _, values = order_statistics(
        df,
        series,
        {name: share for name in names},
        lambda name, n: [min(quotas[names[name]], n) - 1],
    )
    thresholds = {c: values[name][min(quotas[c], 10**18) - 1] for name, c in names.items()}
    # Count rows strictly below and equal to each threshold to detect hash ties.
    aggs = []
    for i, c in enumerate(classes):
        t = thresholds[c]
        aggs.append(F.count_if(in_class(c) & (F.col(hcol) < F.lit(t))).alias(f"lt{i}"))
        aggs.append(F.count_if(in_class(c) & (F.col(hcol) == F.lit(t))).alias(f"eq{i}"))
    row = df.agg(*aggs).first()
    cond = F.lit(False)
    for i, c in enumerate(classes):
        t = thresholds[c]
        below, equal = int(row[f"lt{i}"]), int(row[f"eq{i}"])
        need = quotas[c] - below
        if need >= equal:
            pick = F.col(hcol) <= F.lit(t)
        else:
            # Rare 64-bit hash collision at the boundary: take the smallest keys.
            tied = [
                r[0]
                for r in df.filter(in_class(c) & (F.col(hcol) == F.lit(t)))
                .select(key)
                .orderBy(key)
                .limit(need)
                .collect()
            ]
            pick = (F.col(hcol) < F.lit(t)) | ((F.col(hcol) == F.lit(t)) & F.col(key).isin(tied))
        cond = cond | (in_class(c) & pick)
    return cond


def flip_labels(
    df: DataFrame, pct: float = 0.02, seed: int = 42, label: str = "churn", key: str = "user_id"
) -> DataFrame:
    """Flip exactly floor(pct * n) labels (n = rows), adding a 0/1 ``flipped``.

    Does nothing unless 0 < pct <= 0.5. The flipped rows are the ones with
    the smallest seeded hash of ``key``.
    """
    if not (0 < pct <= 0.5):
        return df.withColumn("flipped", F.lit(0))
    hcol = "_flip_h"
    hashed = df.withColumn(hcol, hash_key(F.col(key), seed, _FLIP_SALT))
    n = hashed.count()
    k = int(math.floor(pct * n))
    if k == 0:
        return df.withColumn("flipped", F.lit(0))
    chosen = _choose_smallest(hashed, hcol, key, {"all": k}, None, k / n)
    out = hashed.withColumn("flipped", chosen.cast("int"))
    out = out.withColumn(
        label, F.when(F.col("flipped") == 1, (F.lit(1) - F.col(label))).otherwise(F.col(label)).cast("int")
    )
    return out.drop(hcol)


def split_quotas(class_counts: dict, test_size: float) -> dict:
    """Holdout rows per class: floor shares of ceil(test_size * n), then the
    remainder one each to the largest fractional parts (ties by class)."""
    n = sum(class_counts.values())
    h = int(math.ceil(test_size * n))
    exact = {c: h * cnt / n for c, cnt in class_counts.items()}
    quotas = {c: int(math.floor(v)) for c, v in exact.items()}
    rest = h - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), str(c)))
    for c in order[:rest]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "churn", key: str = "user_id"
) -> DataFrame:
    """Add ``split`` = 'holdout' or 'fit', keeping class shares exactly."""
    hcol = "_split_h"
    hashed = df.withColumn(hcol, hash_key(F.col(key), seed, _SPLIT_SALT))
    counts = {r[label]: int(r["n"]) for r in hashed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return df.withColumn("split", F.lit("fit"))
    quotas = split_quotas(counts, test_size)
    chosen = _choose_smallest(hashed, hcol, key, quotas, label, test_size)
    return hashed.withColumn("split", F.when(chosen, F.lit("holdout")).otherwise(F.lit("fit"))).drop(hcol)


def sample_users(df: DataFrame, n: int = 20000, seed: int = 42, key: str = "user_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, the same for a seed.

    The rows with the n smallest seeded hashes: their hash threshold is an
    exact order statistic, then a filter keeps them where they are, so no
    task or driver gathers n rows from every partition.
    """
    hcol = "_sample_h"
    hashed = df.withColumn(hcol, hash_key(F.col(key), seed, _SAMPLE_SALT))
    total = hashed.count()
    k = min(int(n), total)
    if k == total:
        return df
    chosen = _choose_smallest(hashed, hcol, key, {"all": k}, None, k / max(total, 1))
    return hashed.filter(chosen).drop(hcol)
