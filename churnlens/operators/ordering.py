"""Running totals in a global order without funnelling rows into one task.

A window ordered over a whole table (``Window.orderBy`` without
``partitionBy``) moves every row to a single task. Here the ordered column
is cut into value-range buckets of bounded size (cut points from
``approxQuantile``), each bucket is totalled, the running offsets of the
buckets are folded in as a small literal map, and the running sum inside
each bucket is a window partitioned by bucket. Buckets hold at most about
``rows_per_bucket`` distinct values, so no task sees more than that.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000


def _lookup(mapping: dict[int, float | int], key: Column, default=0) -> Column:
    """Value of a small driver-side dict for an integer key column."""
    if not mapping:
        return F.lit(default)
    if len(mapping) == 1:
        (only,) = mapping.values()
        return F.lit(only)
    pairs = [x for k, v in sorted(mapping.items()) for x in (F.lit(int(k)), F.lit(v))]
    return F.coalesce(F.element_at(F.create_map(*pairs), key), F.lit(default))


def range_buckets(df: DataFrame, order_col: str, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> tuple[DataFrame, int]:
    """Add ``_bucket``: 0 for the lowest values, increasing with ``order_col``.

    Rows with equal values always share a bucket.
    """
    n_buckets = max(1, math.ceil(n_rows / rows_per_bucket))
    if n_buckets == 1:
        return df.withColumn("_bucket", F.lit(0)), 1
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (10 * n_buckets))
    splits = sorted(set(float(c) for c in cuts if c is not None and not math.isnan(c)))
    splits = [-math.inf, *splits, math.inf]
    tmp = "_order_value"
    bucketizer = Bucketizer(splits=splits, inputCol=tmp, outputCol="_bucket_d", handleInvalid="keep")
    out = bucketizer.transform(df.withColumn(tmp, F.col(order_col).cast("double")))
    out = out.withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d", tmp)
    return out, len(splits) - 1


def running_sums(
    df: DataFrame,
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = True,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sums of ``sum_cols``) and ``idx``
    (1-based position) in the order of ``order_col``.

    ``order_col`` must be unique per row (for example, a table grouped by it).
    """
    totals_row = df.agg(F.count(F.lit(1)).alias("n")).first()
    n_rows = int(totals_row["n"])
    bucketed, n_buckets = range_buckets(df, order_col, n_rows, rows_per_bucket)
    # Rank buckets in the walking order: 0 is the first bucket walked.
    if descending:
        bucketed = bucketed.withColumn("_walk", F.lit(n_buckets - 1) - F.col("_bucket"))
        order = F.col(order_col).desc()
    else:
        bucketed = bucketed.withColumn("_walk", F.col("_bucket"))
        order = F.col(order_col).asc()
    offsets: dict[str, dict[int, float]] = {c: {} for c in [*sum_cols, "_n"]}
    if n_buckets > 1:
        per = bucketed.groupBy("_walk").agg(
            *[F.sum(c).alias(c) for c in sum_cols], F.count(F.lit(1)).alias("_n")
        ).collect()
        per = sorted(per, key=lambda r: r["_walk"])
        running = {c: 0 for c in [*sum_cols, "_n"]}
        for r in per:
            for c in running:
                offsets[c][r["_walk"]] = running[c]
                running[c] += r[c] or 0
    w = Window.partitionBy("_walk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [
        (_lookup(offsets[c], F.col("_walk")) + F.sum(c).over(w)).alias(f"cum_{c}") for c in sum_cols
    ]
    idx = (_lookup(offsets["_n"], F.col("_walk")) + F.row_number().over(Window.partitionBy("_walk").orderBy(order))).alias("idx")
    return bucketed.select(*df.columns, *cols, idx, "_walk")
