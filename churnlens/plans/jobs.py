"""Runnable jobs: each reads the shop's tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the Parquet
tables ``shop_events``, ``test_predictions``, ``gbt_trees``,
``logit_weights`` and ``candidate_report``. Jobs that store results write
them under the session's shared work folder (see
:func:`churnlens.session.work_dir`) and return the stored table.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import churnlens
from churnlens.config import ALL_MONTH_FILES, CLIPPED_COLUMNS, FEATURE_COLUMNS, NEWEST_MONTH, Settings
from churnlens.operators import align as AL
from churnlens.operators import drift as DR
from churnlens.operators import forest as FO
from churnlens.operators import impute as IM
from churnlens.operators import labels as L
from churnlens.operators import linear as LIN
from churnlens.operators import metrics as M
from churnlens.operators import models as MD
from churnlens.operators import reports as RP
from churnlens.operators import rollup as R
from churnlens.operators import sessions as S
from churnlens.operators import shap as SH
from churnlens.operators import trees as TR
from churnlens.operators.calibration import calibrate_scores
from churnlens.operators.cleaning import clean_events, quarantine_bad_events
from churnlens.operators.enrich import apply_caps, approx_caps, caps_table, clip_caps, derive_features, enrich_features
from churnlens.operators.exports import export_quality_report
from churnlens.operators.periods import period_ends
from churnlens.operators.sampling import flip_labels, sample_users, stratified_split
from churnlens.plans import cohorts as C
from churnlens.plans import explain as EX
from churnlens.plans import monthly as MO
from churnlens.plans import scoring as SC
from churnlens.plans import training as TRN
from churnlens.session import fresh_dir, path_exists, work_dir
from churnlens.sources.events import load_period_events, period_rows, read_event_exports, read_events
from churnlens.sources.sinks import materialize, publish_table, write_for_lookup, write_table
from churnlens.sources.tables import (
    read_candidate_report,
    read_gbt_trees,
    read_logit_weights,
    read_test_predictions,
    table_path,
)
from churnlens.streaming import features as ST_F
from churnlens.streaming import labels as ST_L

SETTINGS = Settings()

#: Scoring takes far longer than reading, so test users are stored in files small enough to share the work.
TEST_ROWS_PER_FILE = 50_000


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "shop_events"))


def _history_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.valid_period_events(_events(spark, data_dir), SETTINGS.periods.history)


# ---- cleaning and periods -------------------------------------------------


def clean_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, valid event rows of the whole log."""
    return clean_events(_events(spark, data_dir))


def quarantine_bad_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with unusable times, with the reason, stored for inspection."""
    raw = spark.read.parquet(table_path(data_dir, "shop_events"))
    return publish_table(quarantine_bad_events(raw), "quarantine_bad_events")


def export_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, odd times, repeats and gaps of every monthly export."""
    return export_quality_report(spark.read.parquet(table_path(data_dir, "shop_events")))


def load_period_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history files' rows, untouched apart from types and NaN prices."""
    return load_period_events(spark.read.parquet(table_path(data_dir, "shop_events")), SETTINGS.periods.history)


def period_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid time and valid row count of history, test and future."""
    p = SETTINGS.periods
    periods = {"history": p.history, "test": p.test, "future": p.future}
    return period_ends(clean_events(_events(spark, data_dir)), periods).select("period", "period_end", "n_rows")


# ---- per-user measures of the history period ------------------------------


def click_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-purchase events per history user, NULL and odd event types included."""
    return R.click_counts(_history_valid(spark, data_dir))


def purchase_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events (event_type exactly 'purchase') per history user."""
    return R.purchase_counts(_history_valid(spark, data_dir))


def active_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct UTC calendar days with activity per history user."""
    return R.active_days(_history_valid(spark, data_dir))


def avg_order_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of each history user's purchase rows (0 when none)."""
    return R.avg_order_value(_history_valid(spark, data_dir))


def total_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of prices of each history user's purchase rows (0 when none)."""
    return R.total_spend(_history_valid(spark, data_dir))


def unique_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct product categories per history user (NULL when none)."""
    return R.unique_categories(_history_valid(spark, data_dir))


def unique_brands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct brands per history user (NULL when none)."""
    return R.unique_brands(_history_valid(spark, data_dir))


def approx_unique_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct category and brand counts, for logs too large for exact counts."""
    return R.approx_unique_counts(_history_valid(spark, data_dir))


def recency_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each history user's last event to the end of the history period."""
    return R.recency_days(_history_valid(spark, data_dir))


def account_age_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each history user's first event in the period to its end."""
    return R.account_age_days(_history_valid(spark, data_dir))


def avg_session_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes of the sessions each history user owns (0 when none)."""
    return R.avg_session_time(_history_valid(spark, data_dir))


# ---- sessions --------------------------------------------------------------


def session_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last time, minutes and event count of every history session."""
    return S.session_durations(_history_valid(spark, data_dir))


def session_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user credited with each history session: the one of its earliest event."""
    return S.session_owner(_history_valid(spark, data_dir))


def sessions_with_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History session table: minutes together with the owning user."""
    return S.sessions_with_owner(_history_valid(spark, data_dir))


def shared_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History sessions holding events of two or more users, with their owner."""
    return S.shared_sessions(_history_valid(spark, data_dir))


# ---- user tables, cohorts and labels ---------------------------------------


def history_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazy history roll-up (not stored)."""
    return C.period_user_table(_events(spark, data_dir), SETTINGS.periods.history, SETTINGS)


def stored_history_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """History roll-up stored once, for jobs that read it several times."""
    return materialize(history_user_table(spark, data_dir), "history_users")


def stored_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled history cohort stored once, for multi-pass jobs."""
    return materialize(C.churn_cohort_snapshot(_events(spark, data_dir), SETTINGS), "history_cohort")


def user_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History roll-up, stored as the newest version and read back."""
    return publish_table(history_user_table(spark, data_dir), "user_feature_table")


def enriched_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """21 model features of every history user, stored as the newest version."""
    enriched, _caps = enrich_features(stored_history_users(spark, data_dir), SETTINGS.clip_quantile)
    return publish_table(enriched, "enriched_feature_table")


def label_by_absence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history user flagged as churned when absent from the next month's file."""
    events = _events(spark, data_dir)
    users = C.period_user_table(events, SETTINGS.periods.history, SETTINGS)
    return L.label_by_absence(users, period_rows(events, SETTINGS.periods.next)).select("user_id", "churn")


def active_cohort_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History users seen within the last 14 days of the period."""
    return L.active_cohort(history_user_table(spark, data_dir), SETTINGS.cohort_window_days)


def churn_cohort_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-day history cohort with its features and absence labels from the next month."""
    return C.churn_cohort_snapshot(_events(spark, data_dir), SETTINGS)


def test_cohort_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-day cohort of the test month labelled by absence from the following month."""
    return C.test_cohort_snapshot(_events(spark, data_dir), SETTINGS)


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class counts of the labelled training cohort and the positive-class weight."""
    return L.class_balance(churn_cohort_snapshot_job(spark, data_dir))


def label_by_inactivity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity label (more than 30 days) for the test month's users."""
    users = C.period_user_table(_events(spark, data_dir), SETTINGS.periods.test, SETTINGS)
    return L.label_by_inactivity(users, SETTINGS.inactivity_threshold).select(
        "user_id", "days_since_last_visit", "churn", "labels_source"
    )


def label_by_rule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule label for every history user: no purchase and long absence, or very little activity."""
    return L.label_by_rule(history_user_table(spark, data_dir)).select("user_id", "churn")


def monthly_churn_rates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of each month's late-active cohort against the following file."""
    return C.monthly_churn_rates(_events(spark, data_dir), window_days=SETTINGS.cohort_window_days,
                                 inactive_days=SETTINGS.inactive_days)


def segment_churn_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and mean behaviour of the training cohort by recency bin and buyer status."""
    return C.segment_churn_profile(churn_cohort_snapshot_job(spark, data_dir))


# ---- enrichment, clipping, sampling ----------------------------------------


def clip_caps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.99 caps of the ten clipped columns over all history users."""
    derived = derive_features(stored_history_users(spark, data_dir))
    return caps_table(spark, clip_caps(derived, SETTINGS.clip_quantile))


def clip_caps_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate caps from mergeable quantile sketches, exact counts."""
    derived = derive_features(history_user_table(spark, data_dir))
    return approx_caps(derived, SETTINGS.clip_quantile)


def clip_upper_quantile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users' heavy-tailed columns capped with the training cohort's caps."""
    events = _events(spark, data_dir)
    train = derive_features(stored_cohort(spark, data_dir))
    test = derive_features(C.test_cohort_snapshot(events, SETTINGS))
    caps = {k: v for k, (v, _n) in clip_caps(train, SETTINGS.clip_quantile).items()}
    return apply_caps(test.select("user_id", *CLIPPED_COLUMNS), caps)


def flip_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cohort with exactly 2% of its labels flipped, chosen by a seeded hash."""
    cohort = stored_cohort(spark, data_dir)
    return flip_labels(cohort, SETTINGS.label_noise_pct, SETTINGS.seed).select("user_id", "churn", "flipped")


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training cohort split into fit and holdout rows (20%) with class shares kept."""
    cohort = stored_cohort(spark, data_dir)
    return stratified_split(cohort, SETTINGS.holdout_size, SETTINGS.seed).select("user_id", "churn", "split")


def sample_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly 20,000 enriched history users (or all), chosen by a seeded hash."""
    enriched, _ = enrich_features(stored_history_users(spark, data_dir), SETTINGS.clip_quantile)
    return sample_users(enriched, 20000, SETTINGS.seed)


def build_train_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test tables, each stored as the newest version, as one long table."""
    return _stored_train_test(spark, _events(spark, data_dir), "processed")


def train_test_from_exports(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The same tables built from a folder of monthly CSV exports, one per period file."""
    p = SETTINGS.periods
    names = dict.fromkeys([*p.history, *p.next, *p.test, *p.future])
    events = read_event_exports(spark, [f"{exports_dir}/{name}" for name in names])
    # Parsing CSV is slow and the tables need several passes over the log.
    return _stored_train_test(spark, materialize(events, "event_exports"), "processed_exports")


def _stored_train_test(spark: SparkSession, events: DataFrame, name: str) -> DataFrame:
    tt = C.build_train_test(events, SETTINGS)
    train = publish_table(tt.train, f"{name}_train")
    test = publish_table(tt.test, f"{name}_test")
    cols = ["user_id", *FEATURE_COLUMNS, "churn"]
    return train.select(F.lit("train").alias("split"), *cols).unionByName(
        test.select(F.lit("test").alias("split"), *cols)
    )


# ---- stored scores: metrics and reports -------------------------------------

# Threshold kept by the winning candidate of the stored run.
STORED_BEST_THRESHOLD = 0.10


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_test_predictions(spark, data_dir)


def roc_auc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of the stored test scores, ties counting half."""
    return M.roc_auc(_predictions(spark, data_dir))


def average_precision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step sum over distinct scores) of the stored test scores."""
    return M.average_precision(_predictions(spark, data_dir))


def f1_at_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the stored test scores at the kept threshold 0.10."""
    return M.f1_at_threshold(_predictions(spark, data_dir), STORED_BEST_THRESHOLD)


def threshold_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the stored test scores at the 19 thresholds 0.05 to 0.95."""
    return M.threshold_sweep(_predictions(spark, data_dir))


def best_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid threshold with the highest F1 on the stored test scores."""
    return M.best_threshold(M.threshold_sweep(_predictions(spark, data_dir)))


def roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve points of the stored test scores, collinear points dropped."""
    return M.roc_curve(_predictions(spark, data_dir))


def pr_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall curve of the stored test scores, one point per distinct score."""
    return M.pr_curve(_predictions(spark, data_dir))


def curve_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid areas under the ROC and precision-recall curves of the stored scores."""
    return M.curve_areas(_predictions(spark, data_dir))


def holdout_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-metrics record of the stored scores at threshold 0.10."""
    return M.holdout_metrics(_predictions(spark, data_dir), STORED_BEST_THRESHOLD, "future")


def roc_auc_binned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC-AUC from a score histogram, for very large score tables."""
    return M.roc_auc_binned(_predictions(spark, data_dir))


def apply_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted churn classes of the stored scores at threshold 0.10."""
    return M.apply_threshold(_predictions(spark, data_dir), STORED_BEST_THRESHOLD).select(
        "user_id", "churn_proba", "churn_pred"
    )


def top_at_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 200 test users with the highest stored churn probability."""
    return M.top_at_risk(_predictions(spark, data_dir), 200)


def candidate_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of every past run ranked by holdout ROC-AUC."""
    return RP.candidate_leaderboard(read_candidate_report(spark, data_dir))


def choose_best_candidate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning candidate and its threshold for every past run."""
    return RP.choose_best_candidate(read_candidate_report(spark, data_dir))


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested run records written as JSON documents and read back."""
    records = RP.run_records(read_candidate_report(spark, data_dir))
    return RP.store_run_records(records, fresh_dir(spark, "run_report"))


# ---- stored models: scoring, importances, explanations ---------------------


def _model_features(spark: SparkSession, data_dir: str) -> list[str]:
    return LIN.feature_order(read_logit_weights(spark, data_dir))


def stored_enriched_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched history users, stored once for the scoring and SHAP jobs."""
    enriched, _ = enrich_features(stored_history_users(spark, data_dir), SETTINGS.clip_quantile)
    return materialize(enriched, "enriched_history")


def score_users_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and churn probability of every history user under the stored logistic model."""
    enriched, _ = enrich_features(stored_history_users(spark, data_dir), SETTINGS.clip_quantile)
    return LIN.score_with_logit(enriched, read_logit_weights(spark, data_dir))


def score_users_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin and churn probability of every history user under the stored tree model."""
    enriched, _ = enrich_features(stored_history_users(spark, data_dir), SETTINGS.clip_quantile)
    return FO.score_with_trees(enriched, TR.load_trees(read_gbt_trees(spark, data_dir)))


def feature_importances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised mean split gain of each feature in the stored tree model."""
    features = read_logit_weights(spark, data_dir).filter(F.col("position") >= 1).select("feature")
    return TR.split_gain_importances(read_gbt_trees(spark, data_dir), features)


def shap_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user, per-feature tree SHAP contributions of the stored tree model."""
    enriched = stored_enriched_history(spark, data_dir)
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    return SH.shap_values(enriched, trees, _model_features(spark, data_dir))


def shap_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute SHAP contribution per feature over all history users."""
    enriched = stored_enriched_history(spark, data_dir)
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    return SH.mean_abs_shap(enriched, trees, _model_features(spark, data_dir))


def at_risk_explained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 users by tree score, each with its three strongest features."""
    enriched = stored_enriched_history(spark, data_dir)
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    features = _model_features(spark, data_dir)
    return EX.explain_top_users(enriched, trees, features, n=200, top_features=3)


def evaluate_saved_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored tree model scored on the newest labelled month's cohort.

    Only the test month is rolled up: its cohort, labelled by the following
    month and enriched with its own caps, is exactly the test side of the
    train/test tables.
    """
    cohort = materialize(C.test_cohort_snapshot(_events(spark, data_dir), SETTINGS), "test_cohort")
    test, _caps = enrich_features(cohort, SETTINGS.clip_quantile)
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    scored = FO.score_with_trees(test, trees).join(test.select("user_id", "churn"), "user_id")
    scored = materialize(scored, "saved_model_scores")
    return M.holdout_metrics(scored, STORED_BEST_THRESHOLD, "future", label="churn")


def align_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History user table aligned to the stored model's feature order."""
    return AL.align_features(history_user_table(spark, data_dir), _model_features(spark, data_dir))


def impute_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each model feature over the training rows."""
    tt = C.build_train_test(_events(spark, data_dir), SETTINGS, flip=False)
    return IM.medians_table(spark, IM.learn_medians(tt.train, FEATURE_COLUMNS))


# ---- training and the trained model ------------------------------------------


def stream_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """State folder of a stream over the event table of ``data_dir``.

    An event folder keeps its state as files are added, so the next run reads
    only the new ones. A single file can only be replaced, which starts anew.
    """
    path = table_path(data_dir, "shop_events")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(jpath).isDirectory():
        return f"{run_dir(spark, data_dir)}/{name}"
    stamp = f"{fs.makeQualified(jpath).toString()}|{churnlens.__version__}|{SETTINGS!r}"
    return work_dir(spark, "streams", hashlib.sha1(stamp.encode()).hexdigest()[:16], name)


def run_dir(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS) -> str:
    """Artifact folder of training runs over ``data_dir`` (model, reports, tables).

    The folder is keyed by path, size and modification time of every event file,
    the library version and the settings, so artifacts of changed data or code
    are never reused.
    """
    path = table_path(data_dir, "shop_events")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, listing = [], fs.listFiles(jpath, True)
    while listing.hasNext():
        status = listing.next()
        files.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
    stamp = "\n".join([*sorted(files), churnlens.__version__, repr(settings)])
    return work_dir(spark, "runs", hashlib.sha1(stamp.encode()).hexdigest()[:16])


def _cached_fit(spark: SparkSession, data_dir: str, settings: Settings = SETTINGS):
    """A fit function that stores each fitted candidate under the run folder
    and reuses it when the same candidate was fitted on the same rows.

    Candidates fitted on the same rows at the same time share their medians."""
    root = f"{run_dir(spark, data_dir, settings)}/fits"
    medians: dict[tuple, dict[str, float]] = {}
    learning: defaultdict[tuple, Lock] = defaultdict(Lock)

    def fit(rows: DataFrame, candidate, features, tag: str):
        params = hashlib.sha1(f"{MD.settings_key(candidate)}|{list(features)}".encode())
        path = f"{root}/{candidate.name}_{tag}_{params.hexdigest()[:12]}"
        if path_exists(spark, f"{path}/meta"):
            return MD.load_model(path)
        shared = (tag, *features)
        with learning[shared]:
            if shared not in medians:
                medians[shared] = IM.learn_medians(rows, features)
        model = MD.fit_candidate(rows, candidate, features, medians=medians[shared])
        MD.save_model(model, path)
        return model

    return fit


def _train_test(spark: SparkSession, data_dir: str, flip: bool = True):
    return C.build_train_test(_events(spark, data_dir), SETTINGS, flip=flip)


def train_churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training entry point: build and store train/test, compare the three
    candidates, refit the winner, store every artifact, return test scores."""
    return _train(spark, data_dir, SETTINGS)[0].predictions


def train_newest_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same for the newest month's customers, whose following month doesn't
    exist yet: their labels come from inactivity."""
    run, source = _train(spark, data_dir, Settings(periods=NEWEST_MONTH))
    return run.predictions.withColumn("labels_source", F.lit(source))


def _train(spark: SparkSession, data_dir: str, settings: Settings) -> tuple[TRN.TrainingRun, str]:
    out = run_dir(spark, data_dir, settings)
    tt = C.build_train_test(_events(spark, data_dir), settings)
    train = write_table(tt.train, f"{out}/processed_train")
    test = write_for_lookup(materialize(tt.test, "test_rows"), f"{out}/processed_test", "user_id", TEST_ROWS_PER_FILE)
    fit = _cached_fit(spark, data_dir, settings)
    return TRN.train_churn_model(train, test, out, tt.labels_source, seed=settings.seed, fit=fit), tt.labels_source


def _trained(spark: SparkSession, data_dir: str):
    """The model stored by the training entry point, training it if absent."""
    out = run_dir(spark, data_dir)
    if not path_exists(spark, f"{out}/model/meta"):
        train_churn_model_job(spark, data_dir)
    return MD.load_model(f"{out}/model"), spark.read.parquet(f"{out}/processed_test"), out


def batch_score_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored enriched test table with the stored model and write it."""
    model, test, out = _trained(spark, data_dir)
    scored = SC.batch_score(model, test, align=False)
    return write_table(scored, f"{out}/scored_users")


def score_single_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of one test user (the smallest user_id), aligned.

    The stored table is laid out for such lookups, so few of its parts are read.
    """
    model, test, _ = _trained(spark, data_dir)
    user_id = test.agg(F.min("user_id")).first()[0]
    return SC.score_one_user(model, test, user_id)


def refit_winner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the winner refitted on all training rows."""
    model, test, _ = _trained(spark, data_dir)
    return MD.score(model, test, keep=["user_id", "churn"]).select(
        "user_id", "churn_proba", F.col("churn").alias("churn_true")
    )


def model_save_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the winner as fitted, and after storing and reloading it.

    A model stored earlier has been through a file already, so the winner is then
    fitted again on the same rows. Either way it is compared while still in memory.
    """
    out = run_dir(spark, data_dir)
    if path_exists(spark, f"{out}/model/meta"):
        stored = MD.load_model(f"{out}/model")
        train = spark.read.parquet(f"{out}/processed_train")
        model = MD.fit_candidate(train, TRN.candidate_by_name(stored.name), stored.features)
    else:
        model = _train(spark, data_dir, SETTINGS)[0].model
    test = spark.read.parquet(f"{out}/processed_test")
    return SC.save_reload_scores(model, test, f"{out}/model_copy")


def compare_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout comparison of the three candidates, written as the report."""
    tt = _train_test(spark, data_dir)
    train = materialize(tt.train, "train_rows")
    comparison = TRN.compare_candidates(train, seed=SETTINGS.seed, fit=_cached_fit(spark, data_dir))
    return write_table(comparison.report, f"{run_dir(spark, data_dir)}/candidate_report_compare")


def _fit_and_score(spark: SparkSession, data_dir: str, candidate) -> DataFrame:
    tt = _train_test(spark, data_dir)
    train = materialize(tt.train, "train_rows")
    model = _cached_fit(spark, data_dir)(train, candidate, FEATURE_COLUMNS, "all")
    return MD.score(model, tt.test, keep=["user_id", "churn"]).select(
        "user_id", "churn_proba", F.col("churn").alias("churn_true")
    )


def fit_boosted_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-limited boosted-tree candidate fitted on the train rows, scoring the test users."""
    return _fit_and_score(spark, data_dir, MD.xgboost_preset())


def fit_boosted_min_leaf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf-limited boosted-tree candidate fitted on the train rows, scoring the test users."""
    return _fit_and_score(spark, data_dir, MD.lightgbm_preset())


def fit_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge logistic coefficients on the train rows with their pre-noise labels."""
    tt = _train_test(spark, data_dir, flip=False)
    train = materialize(tt.train, "train_rows_clean")
    model = MD.fit_candidate(train, MD.logreg_preset(), FEATURE_COLUMNS)
    return spark.createDataFrame(MD.logistic_coefficients(model), "feature string, coefficient double")


def explain_fitted_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global and one-user attributions of the trained model on the training users."""
    model, _test, out = _trained(spark, data_dir)
    train = spark.read.parquet(f"{out}/processed_train")
    user_id = train.agg(F.min("user_id")).first()[0]
    return SC.explain_model(model, train, user_id)


def train_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR curves of the trained model on a 20,000-user training sample."""
    model, _test, out = _trained(spark, data_dir)
    train = spark.read.parquet(f"{out}/processed_train")
    sample = sample_users(train, 20000, SETTINGS.seed)
    scored = materialize(
        MD.score(model, sample, keep=["user_id", "churn"]).withColumnRenamed("churn", "churn_true"), "curve_scores"
    )
    roc = M.roc_curve(scored).select(
        F.lit("roc").alias("curve"), "point", "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y")
    )
    pr = M.pr_curve(scored).select(
        F.lit("pr").alias("curve"), "point", "threshold", F.col("recall").alias("x"), F.col("precision").alias("y")
    )
    return roc.unionByName(pr)


# ---- month by month ----------------------------------------------------------


def feature_history_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's features as they stood after each monthly export."""
    return MO.feature_history(spark, _events(spark, data_dir), fresh_dir(spark, "history"))


def walk_forward_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The out-of-time test of the logistic model, repeated at every month end."""
    return MO.walk_forward_evaluation(spark, _events(spark, data_dir))


def compare_saved_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both saved models on every labelled month's active customers."""
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    return MO.compare_saved_models(_events(spark, data_dir), trees, read_logit_weights(spark, data_dir))


def score_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the newest months' scores from those of the training users, with the scores kept by month."""
    trees = TR.load_trees(read_gbt_trees(spark, data_dir))
    train = _train_test(spark, data_dir, flip=False).train
    return MO.score_drift_by_month(_events(spark, data_dir), train, trees, ALL_MONTH_FILES[-2:], fresh_dir(spark, "monthly_scores"))


def return_after_silence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely customers are to come back after each length of silence."""
    return MO.return_after_silence(clean_events(_events(spark, data_dir)))


# ---- streaming --------------------------------------------------------------


def stream_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History roll-up maintained by a restartable stream over the event table."""
    state = stream_dir(spark, data_dir, "stream_user_features")
    return ST_F.stream_user_features(
        spark, table_path(data_dir, "shop_events"), SETTINGS.periods.history, state, SETTINGS.inactive_days
    )


def stream_session_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History session table maintained by a restartable stream."""
    state = stream_dir(spark, data_dir, "stream_session_durations")
    return ST_F.stream_session_durations(spark, table_path(data_dir, "shop_events"), SETTINGS.periods.history, state)


def stream_churn_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History cohort labelled as next-month events stream in."""
    state = stream_dir(spark, data_dir, "stream_churn_labels")
    cohort = C.churn_cohort_snapshot(_events(spark, data_dir), SETTINGS)
    return ST_L.stream_churn_labels(cohort, spark, table_path(data_dir, "shop_events"), SETTINGS.periods.next, state)


def calibrate_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored test scores turned into the churn rates observed at each score."""
    return calibrate_scores(_predictions(spark, data_dir))


def cohort_retention_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's active users active again 1..5 months later."""
    return C.retention_matrix(_events(spark, data_dir))


def churn_lift_by_decile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate and lift of the stored test scores per score decile."""
    return M.lift_by_bins(_predictions(spark, data_dir), 10)


def feature_drift_psi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of each model feature from the training table
    (history cohort) to the test table (test-month cohort)."""
    tt = _train_test(spark, data_dir, flip=False)
    return DR.population_stability(tt.train, tt.test, FEATURE_COLUMNS, 10)
