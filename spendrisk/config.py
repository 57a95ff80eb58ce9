"""Every threshold, window size and category set used by the jobs.

The defaults reproduce the published rule; callers pass a modified copy
(``dataclasses.replace``) to experiment without touching the code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Categories whose purchases count towards the impulse criterion.
IMPULSE_CATEGORIES = (
    "entertainment",
    "food_dining",
    "misc_net",
    "misc_pos",
    "shopping_net",
    "shopping_pos",
)

# Categories treated as essential spending.
ESSENTIAL_CATEGORIES = (
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
)

# Text values that stand for a missing category or gender; they become 'nan'.
MISSING_TEXT_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>")

# The 24 model features, in the order the forest sees them.
FEATURE_COLUMNS = (
    "amt",
    "hour",
    "dayofweek",
    "day",
    "is_weekend",
    "is_night",
    "is_late_night",
    "is_end_of_month",
    "is_impulse_cat",
    "is_essential_cat",
    "rolling_mean_7",
    "rolling_std_7",
    "rolling_mean_30",
    "rolling_std_30",
    "amt_zscore",
    "txn_velocity_6h",
    "impulse_cat_ratio_last10",
    "time_since_last_txn",
    "rapid_repeat",
    "eom_spike",
    "card_mean_spend",
    "card_std_spend",
    "gender_enc",
    "category_enc",
)

RISK_TIERS = ("HIGH", "MEDIUM", "LOW")


@dataclass(frozen=True)
class Config:
    # Behavioural rule
    impulse_categories: tuple[str, ...] = IMPULSE_CATEGORIES
    essential_categories: tuple[str, ...] = ESSENTIAL_CATEGORIES
    short_window_rows: int = 7
    long_window_rows: int = 30
    drift_window_rows: int = 10
    velocity_seconds: int = 21600
    velocity_min: int = 3
    rapid_repeat_seconds: int = 300
    zscore_min: float = 1.5
    zscore_eps: float = 1e-5
    # A spike is an amount above spike_num / spike_den times the baseline.
    spike_num: int = 3
    spike_den: int = 2
    end_of_month_day: int = 25
    night_hours: tuple[int, ...] = (21, 22, 23)
    late_night_hours: tuple[int, ...] = (0, 1, 2)
    label_min_criteria: int = 3
    # Tiers and ratios
    medium_tier: float = 35.0
    high_tier: float = 60.0
    ratio_eps: float = 1e-5
    # Model
    num_trees: int = 150
    max_depth: int = 12
    min_rows_per_leaf: int = 20
    seed: int = 42
    test_fraction: float = 0.2
    split_seed: int = 42
    score_threshold: float = 50.0
    # Reports
    histogram_bins: int = 50
    top_cards: int = 10
    watchlist_size: int = 5
    mask_keep_chars: int = 14
    importance_top_k: int = 15
    # Skew handling: a card with more rows than this is split into
    # time-ordered chunks of about this many rows for the history windows.
    hot_card_rows: int = 1_000_000
    # Most training rows in one partition. Their number follows from the rows, so that
    # each holds a bounded part of the table.
    training_partition_rows: int = 1_000_000
    least_training_partitions: int = 16
    feature_columns: tuple[str, ...] = field(default=FEATURE_COLUMNS)


DEFAULT_CONFIG = Config()
