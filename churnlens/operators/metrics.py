"""Exact evaluation metrics of (score, label) tables.

Curves and areas are built from one table: per distinct score, the counts
``pos`` and ``neg`` and their running totals ``tp`` and ``fp`` walking from
the highest score down (``tp(s)`` = positives scored >= s). Running totals
use :func:`churnlens.operators.ordering.running_sums`, so no step sorts the
whole table in one task. Threshold sweeps need no order at all: each score
is mapped to the number of grid thresholds it reaches, in one scan.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.ordering import running_sums

# The F1 threshold grid: 0.05, 0.10, ..., 0.95 (k / 20 for k = 1..19).
GRID_STEPS = 20
THRESHOLD_GRID = tuple(k / GRID_STEPS for k in range(1, GRID_STEPS))


def score_counts(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """score, pos, neg per distinct score (partial-aggregated group-by)."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def cumulative_counts(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """score, pos, neg, tp, fp, idx (1 = highest score) per distinct score."""
    counts = score_counts(scored, score, label)
    cum = running_sums(counts, "score", ["pos", "neg"], descending=True)
    return cum.select(
        "score", "pos", "neg", F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "idx"
    )


def roc_auc(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """roc_auc (ties count half; NULL with one class), n_pos, n_neg."""
    cum = cumulative_counts(scored, score, label)
    agg = cum.agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        F.when(denom > 0, F.col("_num") / denom).alias("roc_auc"),
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    )


def average_precision(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """Step-sum average precision over distinct scores; 0 with no positives."""
    cum = cumulative_counts(scored, score, label)
    agg = cum.agg(
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("_num"),
        F.sum("pos").alias("_p"),
    )
    return agg.select(
        F.when(F.col("_p") > 0, F.col("_num") / F.col("_p").cast("double")).otherwise(F.lit(0.0)).alias(
            "average_precision"
        )
    )


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """F1 from counts; 0 when there is nothing to find and nothing was flagged."""
    denom = 2 * tp + fp + fn
    return F.when(denom > 0, (2.0 * tp) / denom.cast("double")).otherwise(F.lit(0.0))


def f1_at_threshold(
    scored: DataFrame, threshold: float, score: str = "churn_proba", label: str = "churn_true"
) -> DataFrame:
    """threshold, tp, fp, fn, f1 with predicted churn when score >= threshold."""
    pred = F.col(score) >= F.lit(float(threshold))
    agg = scored.agg(
        F.count_if(pred & (F.col(label) == 1)).alias("tp"),
        F.count_if(pred & (F.col(label) == 0)).alias("fp"),
        F.count_if(~pred & (F.col(label) == 1)).alias("fn"),
    )
    return agg.select(
        F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1")
    )


def grid_level(score_col):
    """Number of grid thresholds k/20 that a score reaches (0..19)."""
    k = F.floor(score_col * GRID_STEPS).cast("int")
    k = F.when((k + 1) / F.lit(float(GRID_STEPS)) <= score_col, k + 1).otherwise(k)
    k = F.when(k / F.lit(float(GRID_STEPS)) > score_col, k - 1).otherwise(k)
    return F.greatest(F.lit(0), F.least(F.lit(GRID_STEPS - 1), k))


def threshold_sweep(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """threshold, tp, fp, fn, f1 at each of the 19 grid thresholds (one scan).

    Each row is counted once at the highest grid threshold it reaches; the
    19 running totals are then taken over a 19-row table.
    """
    spark = scored.sparkSession
    levels = scored.groupBy(grid_level(F.col(score)).alias("level")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    grid = spark.createDataFrame([(k, k / GRID_STEPS) for k in range(1, GRID_STEPS)], "level int, threshold double")
    p_total = levels.agg(F.sum("pos").alias("P")).first()["P"] or 0
    # Grid thresholds form a fixed 19-row table, so this window is bounded.
    w = Window.orderBy(F.col("level").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = grid.join(F.broadcast(levels), "level", "left").na.fill(0, ["pos", "neg"])
    per = full.select(
        "level", "threshold", F.sum("pos").over(w).alias("tp"), F.sum("neg").over(w).alias("fp")
    )
    return per.select(
        "threshold",
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.lit(int(p_total)) - F.col("tp")).cast("bigint").alias("fn"),
        f1(F.col("tp"), F.col("fp"), F.lit(int(p_total)) - F.col("tp")).alias("f1"),
    )


def best_threshold(sweep: DataFrame) -> DataFrame:
    """best_thr (highest f1, lowest threshold on ties) and its f1."""
    return sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).select(
        F.col("threshold").alias("best_thr"), "f1"
    )


def roc_curve(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true",
              drop_intermediate: bool = True) -> DataFrame:
    """point, threshold, fpr, tpr; first point (+inf, 0, 0); collinear
    interior points dropped when ``drop_intermediate``."""
    cum = cumulative_counts(scored, score, label)
    stats = cum.agg(F.max("idx").alias("m"), F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    m = int(stats["m"] or 0)
    p_total, n_total = int(stats["P"] or 0), int(stats["N"] or 0)
    nxt = cum.select((F.col("idx") - 1).alias("idx"), F.col("pos").alias("pos_next"), F.col("neg").alias("neg_next"))
    joined = cum.join(nxt, "idx", "left")
    if drop_intermediate and m > 2:
        interior = (F.col("idx") > 1) & (F.col("idx") < m)
        collinear = (F.col("pos_next") == F.col("pos")) & (F.col("neg_next") == F.col("neg"))
        kept = joined.filter(~(interior & collinear))
    else:
        kept = joined
    numbered = running_sums(kept.select("score", "tp", "fp"), "score", [], descending=True)
    fpr = F.col("fp") / F.lit(float(n_total)) if n_total > 0 else F.lit(None).cast("double")
    tpr = F.col("tp") / F.lit(float(p_total)) if p_total > 0 else F.lit(None).cast("double")
    points = numbered.select(
        F.col("idx").cast("int").alias("point"), F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr")
    )
    spark = scored.sparkSession
    zero = 0.0
    first = spark.createDataFrame(
        [(0, math.inf, zero if n_total > 0 else None, zero if p_total > 0 else None)],
        "point int, threshold double, fpr double, tpr double",
    )
    return first.unionByName(points)


def pr_curve(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """point, threshold, precision, recall per distinct score (ascending),
    then the end point (NULL, 1, 0)."""
    cum = cumulative_counts(scored, score, label)
    stats = cum.agg(F.max("idx").alias("m"), F.sum("pos").alias("P")).first()
    m = int(stats["m"] or 0)
    p_total = int(stats["P"] or 0)
    recall = F.col("tp") / F.lit(float(p_total)) if p_total > 0 else F.lit(1.0)
    points = cum.select(
        (F.lit(m) - F.col("idx")).cast("int").alias("point"),
        F.col("score").alias("threshold"),
        (F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")).alias("precision"),
        recall.alias("recall"),
    )
    end = scored.sparkSession.createDataFrame(
        [(m, None, 1.0, 0.0)], "point int, threshold double, precision double, recall double"
    )
    return points.unionByName(end)


def trapezoid_area(curve: DataFrame, x: str, y: str) -> DataFrame:
    """Sum over consecutive points of |x_b - x_a| * (y_a + y_b) / 2, as ``area``.

    Consecutive points are paired by an equi-join on the point number, so
    no ordered window over the whole curve is needed. NULL when any
    coordinate is NULL.
    """
    a = curve.select("point", F.col(x).alias("xa"), F.col(y).alias("ya"))
    b = curve.select((F.col("point") - 1).alias("point"), F.col(x).alias("xb"), F.col(y).alias("yb"))
    seg = a.join(b, "point")
    return seg.agg(
        F.sum(F.abs(F.col("xb") - F.col("xa")) * (F.col("ya") + F.col("yb")) / 2.0).alias("area"),
        F.count_if(F.col("xa").isNull() | F.col("ya").isNull() | F.col("xb").isNull() | F.col("yb").isNull()).alias("_nulls"),
    ).select(F.when(F.col("_nulls") == 0, F.coalesce(F.col("area"), F.lit(0.0))).alias("area"))


def curve_areas(scored: DataFrame, score: str = "churn_proba", label: str = "churn_true") -> DataFrame:
    """roc_area and pr_area: trapezoid areas under the two curves."""
    roc = trapezoid_area(roc_curve(scored, score, label), "fpr", "tpr").select(F.col("area").alias("roc_area"))
    pr = trapezoid_area(pr_curve(scored, score, label), "recall", "precision").select(F.col("area").alias("pr_area"))
    roc_v = roc.first()["roc_area"]
    pr_v = pr.first()["pr_area"]
    return scored.sparkSession.createDataFrame([(roc_v, pr_v)], "roc_area double, pr_area double")


def holdout_metrics(
    scored: DataFrame,
    threshold: float,
    labels_source: str,
    score: str = "churn_proba",
    label: str = "churn_true",
) -> DataFrame:
    """The test-metrics record: roc_auc, pr_auc, f1 at the kept threshold,
    best_threshold_used, n_test, n_pos_test, n_neg_test, labels_source."""
    auc = roc_auc(scored, score, label).first()
    ap = average_precision(scored, score, label).first()
    f1 = f1_at_threshold(scored, threshold, score, label).first()
    n_pos, n_neg = int(auc["n_pos"]), int(auc["n_neg"])
    row = (auc["roc_auc"], float(ap["average_precision"]), float(f1["f1"]), float(threshold),
           n_pos + n_neg, n_pos, n_neg, labels_source)
    return scored.sparkSession.createDataFrame(
        [row],
        "roc_auc double, pr_auc double, f1 double, best_threshold_used double, n_test bigint, "
        "n_pos_test bigint, n_neg_test bigint, labels_source string",
    )


def roc_auc_binned(
    scored: DataFrame, score: str = "churn_proba", label: str = "churn_true", bins: int = 2000
) -> DataFrame:
    """Approximate ROC-AUC from a histogram of at most ``2 * bins`` score bins.

    Bin edges are approximate quantiles of the positives' and of the
    negatives' scores, so each bin holds about 1/bins of either class; pairs
    inside one bin count half, which bounds the error by about 1/(2*bins).
    The final walk is over the small bin table only.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / bins for i in range(1, bins)]
    pos_cuts = scored.filter(F.col(label) == 1).approxQuantile(score, probs, 0.1 / bins)
    neg_cuts = scored.filter(F.col(label) == 0).approxQuantile(score, probs, 0.1 / bins)
    cuts = sorted(set(float(c) for c in [*pos_cuts, *neg_cuts] if c is not None and not math.isnan(c)))
    splits = [-math.inf, *cuts, math.inf]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="bin", handleInvalid="keep").transform(
        scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    )
    hist = binned.groupBy("bin").agg(
        F.count_if(F.col("_y") == 1).alias("pos"), F.count_if(F.col("_y") == 0).alias("neg")
    )
    # The histogram has at most 2 * bins rows, so one ordered window is bounded.
    w = Window.orderBy(F.col("bin").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("pos", "neg", F.sum("pos").over(w).alias("tp"))
    agg = cum.agg(
        F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)).alias("_num"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    denom = F.col("n_pos").cast("double") * F.col("n_neg").cast("double")
    return agg.select(
        F.when(denom > 0, F.col("_num") / denom).alias("roc_auc"),
        F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
    )


def apply_threshold(scored: DataFrame, threshold: float, score: str = "churn_proba") -> DataFrame:
    """Append churn_pred = score >= threshold (inclusive) as 0/1."""
    return scored.withColumn("churn_pred", (F.col(score) >= F.lit(float(threshold))).cast("int"))


def top_at_risk(scored: DataFrame, n: int = 200, score: str = "churn_proba", key: str = "user_id",
                keep: Sequence[str] = ("churn_true",)) -> DataFrame:
    """The n highest scores (ties by key), numbered rank 1..n.

    A top-n: each partition keeps its n best, one task merges them.
    """
    top = scored.orderBy(F.col(score).desc(), F.col(key).asc()).limit(int(n))
    w = Window.orderBy(F.col(score).desc(), F.col(key).asc())
    # The window runs over at most n rows (the top-n result).
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, score, *keep)


def lift_by_bins(
    scored: DataFrame, bins: int = 10, score: str = "churn_proba", label: str = "churn_true"
) -> DataFrame:
    """bin (1 = highest scores), n_users, churners, churn_rate, lift,
    min_score, max_score over score bins of near-equal size.

    Bin edges are exact order statistics of the scores (at ranks
    n*i/bins); rows equal to an edge fall in the higher bin, so tied scores
    always share a bin. ``lift`` is the bin's churn rate over the overall rate.
    """
    from pyspark.ml.feature import Bucketizer

    from churnlens.operators.order_stats import order_statistics

    series = {"s": F.col(score).cast("double")}

    def ranks_for(_name, n):
        return sorted({min(n - 1, (n * i) // bins) for i in range(1, bins)}) if n > 0 else []

    counts, values = order_statistics(scored, series, {"s": [i / bins for i in range(1, bins)]}, ranks_for)
    cuts = sorted(set(float(v) for v in values.get("s", {}).values()))
    splits = [-math.inf, *cuts, math.inf]
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_b", handleInvalid="keep").transform(
        scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"))
    )
    n_bins = len(splits) - 1
    per = binned.groupBy("_b").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("_y") == 1).alias("churners"),
        F.min("_s").alias("min_score"),
        F.max("_s").alias("max_score"),
    )
    totals = scored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    overall = (totals["p"] / totals["n"]) if totals["n"] else None
    rate = F.col("churners") / F.col("n_users").cast("double")
    return per.select(
        (F.lit(n_bins) - F.col("_b")).cast("int").alias("bin"),
        "n_users",
        "churners",
        rate.alias("churn_rate"),
        (rate / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"),
        "min_score",
        "max_score",
    )
