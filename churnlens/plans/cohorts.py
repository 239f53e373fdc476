"""User tables, cohorts and labels of one or more periods.

Everything here is a lazy DataFrame plan over the event log, except the
small scalars folded in as literals (period ends, quantile caps, sample
thresholds), each of which costs one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.config import ALL_MONTH_FILES, CLIPPED_COLUMNS, Settings
from churnlens.functions.features import recency_sentinel
from churnlens.functions.timeparse import days_between
from churnlens.operators.cleaning import clean_events
from churnlens.operators.enrich import derive_features, enrich_features, recency_bin
from churnlens.operators.order_stats import grouped_quantiles
from churnlens.operators.periods import period_label
from churnlens.operators.labels import active_cohort, inactivity_source, label_by_absence, label_by_inactivity
from churnlens.operators.rollup import user_features
from churnlens.operators.sampling import flip_labels
from churnlens.sources.events import period_rows
from churnlens.sources.sinks import materialize


def valid_period_events(events: DataFrame, files: Sequence[str]) -> DataFrame:
    """Cleaned rows of the given export files."""
    return clean_events(period_rows(events, files))


def period_user_table(events: DataFrame, files: Sequence[str], settings: Settings = Settings()) -> DataFrame:
    """Ten-feature roll-up of the given files; ends at their latest valid time."""
    has_sessions = "user_session" in events.columns
    return user_features(
        valid_period_events(events, files), inactive_days=settings.inactive_days, has_sessions=has_sessions
    )


def labelled_cohort(
    events: DataFrame, files: Sequence[str], later_files: Sequence[str], settings: Settings = Settings()
) -> DataFrame:
    """Cohort of ``files`` labelled by absence from ``later_files``."""
    users = period_user_table(events, files, settings)
    cohort = active_cohort(users, settings.cohort_window_days)
    return label_by_absence(cohort, period_rows(events, later_files))


def churn_cohort_snapshot(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """History cohort with absence labels from the next month."""
    p = settings.periods
    return labelled_cohort(events, p.history, p.next, settings)


def test_cohort_snapshot(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Test-month cohort labelled by absence from the following month."""
    p = settings.periods
    return labelled_cohort(events, p.test, p.future, settings)


def labelled_cohorts(events: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Train and test cohorts with absence labels, built in one pass.

    Rows of the history and test files are rolled up together, grouped by
    (period, user), each period ending at its own latest valid time; the
    label join checks (period, user) against the next and future files.
    Returns the ten features, ``churn`` and ``period`` ('train' or 'test').
    """
    p = settings.periods
    own = {"train": list(p.history), "test": list(p.test)}
    later = {"train": list(p.next), "test": list(p.future)}
    valid = clean_events(period_rows(events, [*own["train"], *own["test"]]))
    labelled_valid = valid.withColumn("period", period_label(own))
    users = user_features(
        labelled_valid,
        inactive_days=settings.inactive_days,
        has_sessions="user_session" in events.columns,
        by="period",
    )
    cohort = active_cohort(users, settings.cohort_window_days)
    seen = (
        period_rows(events, [*later["train"], *later["test"]])
        .select(period_label(later).alias("period"), "user_id")
        .distinct()
        .withColumn("_returned", F.lit(1))
    )
    return cohort.join(seen, ["period", "user_id"], "left").withColumn(
        "churn", F.when(F.col("_returned").isNull(), 1).otherwise(0).cast("int")
    ).drop("_returned")


@dataclass
class TrainTest:
    train: DataFrame
    test: DataFrame
    train_caps: dict
    test_caps: dict
    labels_source: str


def build_train_test(events: DataFrame, settings: Settings = Settings(), flip: bool = True) -> TrainTest:
    """Out-of-time train and test tables, each enriched with its own caps.

    Train: history cohort, absence label from the next month, label noise.
    Test: test-month cohort labelled by absence from the future month, or by
    inactivity when no event of a future month exists yet.
    Both cohorts come from one roll-up pass and are stored once; the caps
    of both tables come from one set of exact-quantile passes.
    """
    cohorts = materialize(labelled_cohorts(events, settings), "train_test_cohorts")
    future = list(settings.periods.future)
    labels_source = "future"
    if not future or period_rows(events, future).isEmpty():
        test_rows = label_by_inactivity(cohorts.filter(F.col("period") == "test"), settings.inactivity_threshold)
        labels_source = inactivity_source(settings.inactivity_threshold)
        cohorts = cohorts.filter(F.col("period") == "train").unionByName(test_rows.drop("labels_source"))
    derived = derive_features(cohorts)
    present = [c for c in CLIPPED_COLUMNS if c in derived.columns]
    caps = grouped_quantiles(derived, "period", ["train", "test"], present, settings.clip_quantile)
    train_caps = {c: v for c, (v, _n) in caps["train"].items()}
    test_caps = {c: v for c, (v, _n) in caps["test"].items()}
    train_rows = cohorts.filter(F.col("period") == "train").drop("period")
    test_rows = cohorts.filter(F.col("period") == "test").drop("period")
    train, _ = enrich_features(train_rows, settings.clip_quantile, caps=train_caps)
    test, _ = enrich_features(test_rows, settings.clip_quantile, caps=test_caps)
    if flip:
        train = flip_labels(train, settings.label_noise_pct, settings.seed).drop("flipped")
    return TrainTest(train, test, train_caps, test_caps, labels_source)


def monthly_churn_rates(events: DataFrame, months: Sequence[str] = ALL_MONTH_FILES, window_days: float = 14,
                        inactive_days: int | None = 30) -> DataFrame:
    """Per month file: users, 14-day cohort size, churners and churn rate.

    All months in one plan: last event per (file, user), each file's end,
    and presence of each user in the following file, joined on
    (next file, user_id). No per-month loop of jobs.
    """
    months = list(months)
    pairs = list(zip(months[:-1], months[1:]))
    if not pairs:
        raise ValueError("need at least two consecutive months")
    current = [m for m, _ in pairs]
    valid = clean_events(period_rows(events, current))
    last = valid.groupBy("source_file", "user_id").agg(F.max("event_time").alias("last_time"))
    ends = last.groupBy("source_file").agg(F.max("last_time").alias("end_time"))
    next_of = F.create_map(*[x for m, n in pairs for x in (F.lit(m), F.lit(n))])
    recency = recency_sentinel(days_between(F.col("end_time"), F.col("last_time")), inactive_days)
    # ``ends`` has one row per export file, so broadcasting it is bounded.
    per_user = (
        last.join(F.broadcast(ends), "source_file")
        .withColumn("in_cohort", recency <= F.lit(float(window_days)))
        .withColumn("next_file", next_of[F.col("source_file")])
    )
    later = [n for _, n in pairs]
    seen = (
        period_rows(events, later).select(F.col("source_file").alias("next_file"), "user_id").distinct()
        .withColumn("_returned", F.lit(True))
    )
    labelled = per_user.join(seen, ["next_file", "user_id"], "left")
    out = labelled.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("in_cohort")).alias("cohort_users"),
        F.count_if(F.col("in_cohort") & F.col("_returned").isNull()).alias("churners"),
    )
    return out.withColumn(
        "churn_rate",
        F.when(F.col("cohort_users") > 0, F.col("churners") / F.col("cohort_users").cast("double")),
    ).select("source_file", "n_users", "cohort_users", "churners", "churn_rate")


def segment_churn_profile(cohort: DataFrame) -> DataFrame:
    """Churn rate and mean behaviour per (recency bin, buyer status)."""
    seg = cohort.select(
        recency_bin(F.col("days_since_last_visit")).alias("days_bin"),
        F.when(F.col("purchases") > 0, 1).otherwise(0).cast("int").alias("is_buyer"),
        "churn",
        "clicks",
        "total_spend",
    )
    out = seg.groupBy("days_bin", "is_buyer").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_if(F.col("churn") == 1).alias("churners"),
        F.avg("clicks").alias("mean_clicks"),
        F.avg("total_spend").alias("mean_total_spend"),
    )
    return out.withColumn("churn_rate", F.col("churners") / F.col("n_users").cast("double")).select(
        "days_bin", "is_buyer", "n_users", "churners", "churn_rate", "mean_clicks", "mean_total_spend"
    )


def retention_matrix(events: DataFrame, months: Sequence[str] = ALL_MONTH_FILES) -> DataFrame:
    """Share of each month's active users who are active again k months later.

    A user is active in a month file when it has a valid row there. Each
    user's activity is folded into one bit mask over the months (a per-user
    aggregation), masks are counted (at most 2**months distinct values), and
    the matrix is read off that small table, so no per-user pairs are formed.
    Columns: cohort_file, months_later, cohort_users, retained_users,
    retention_rate.
    """
    months = list(months)
    index = F.create_map(*[x for i, m in enumerate(months) for x in (F.lit(m), F.lit(i))])
    valid = clean_events(period_rows(events, months))
    masks = (
        valid.select("user_id", index[F.col("source_file")].alias("idx"))
        .select("user_id", F.expr("shiftleft(1L, idx)").alias("bit"))
        .groupBy("user_id")
        .agg(F.bit_or("bit").alias("mask"))
        .groupBy("mask")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    cells = F.array(
        *[
            F.struct(F.lit(months[i]).alias("cohort_file"), F.lit(i).alias("m"), F.lit(k).alias("months_later"))
            for i in range(len(months))
            for k in range(1, len(months) - i)
        ]
    )
    # Each of the (at most 2 ** months) mask rows is expanded into the
    # months * (months - 1) / 2 cells of the matrix.
    expanded = masks.select("mask", "users", F.explode(cells).alias("c")).select("mask", "users", "c.*")
    active = F.col("mask").bitwiseAND(F.expr("shiftleft(1L, m)")) != 0
    kept = F.col("mask").bitwiseAND(F.expr("shiftleft(1L, m + months_later)")) != 0
    out = expanded.groupBy("cohort_file", "m", "months_later").agg(
        F.sum(F.when(active, F.col("users")).otherwise(0)).alias("cohort_users"),
        F.sum(F.when(active & kept, F.col("users")).otherwise(0)).alias("retained_users"),
    )
    return out.select(
        "cohort_file",
        "months_later",
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.col("retained_users").cast("bigint").alias("retained_users"),
        F.when(F.col("cohort_users") > 0, F.col("retained_users") / F.col("cohort_users").cast("double")).alias(
            "retention_rate"
        ),
    )
