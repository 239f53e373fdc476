"""Run settings: which export files form each period, and model knobs.

The defaults describe the monthly export layout of the shop's event log:
four history months, one month that is both the label month for training
and the test month, and one following month that labels the test users.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Monthly export files, as named by the shop's export job.
HISTORY_FILES = ("2024-Jul.csv", "2024-Aug.csv", "2024-Sep.csv", "2024-Oct.csv")
NEXT_FILE = "2024-Nov.csv"
FUTURE_FILE = "2024-Dec.csv"
# Every month in export order; monthly churn rates walk consecutive pairs.
ALL_MONTH_FILES = HISTORY_FILES + (NEXT_FILE, FUTURE_FILE)

# The 21 model features in training order (the saved model's column order).
FEATURE_COLUMNS = (
    "clicks",
    "purchases",
    "avg_session_time",
    "active_days",
    "days_since_last_visit",
    "account_age_days",
    "avg_order_value",
    "total_spend",
    "n_unique_categories",
    "n_unique_brands",
    "is_buyer",
    "high_value_user",
    "conversion_rate",
    "engagement",
    "clicks_per_time",
    "order_value_per_time",
    "spend_per_day",
    "purchases_per_day",
    "days_bin_recent",
    "days_bin_medium",
    "days_bin_long",
)

# The ten behavioural columns of the user roll-up, in table order.
BASE_FEATURES = FEATURE_COLUMNS[:10]

# Heavy-tailed columns capped at an upper quantile during enrichment.
CLIPPED_COLUMNS = (
    "clicks",
    "avg_session_time",
    "avg_order_value",
    "total_spend",
    "days_since_last_visit",
    "account_age_days",
    "n_unique_categories",
    "n_unique_brands",
    "engagement",
    "spend_per_day",
)

# Candidate learners in preference order: ties on holdout ROC-AUC go to the earlier one.
CANDIDATE_ORDER = ("lightgbm", "xgboost", "logreg")

RUN_MODE = "hist->next (train) + test->future_or_synthetic (test)"


@dataclass(frozen=True)
class Periods:
    """Which export files make up each period."""

    history: tuple[str, ...] = HISTORY_FILES
    next: tuple[str, ...] = (NEXT_FILE,)
    test: tuple[str, ...] = (NEXT_FILE,)
    future: tuple[str, ...] = (FUTURE_FILE,)


#: Training up to the newest export, which nothing follows yet.
NEWEST_MONTH = Periods(ALL_MONTH_FILES[1:-1], ALL_MONTH_FILES[-1:], ALL_MONTH_FILES[-1:], ())


@dataclass(frozen=True)
class Settings:
    """Feature, label and sampling knobs shared by the training jobs."""

    inactive_days: int | None = 30
    cohort_window_days: float | None = 14
    clip_quantile: float = 0.99
    label_noise_pct: float = 0.02
    inactivity_threshold: float = 30
    holdout_size: float = 0.2
    seed: int = 42
    periods: Periods = field(default_factory=Periods)
