"""The six-criterion impulse rule.

A transaction counts one point for each criterion that holds:

1. its category is an impulse category;
2. its amount lies more than 1.5 deviations above the card's recent mean
   (``amt_zscore`` over the last 30 rows, the row included);
3. it happens at night (21-23 h) or at the weekend; late night alone does not count;
4. the card made at least three purchases in the six hours up to it;
5. it follows the card's previous purchase by less than five minutes, which
   includes a card's first purchase, whose gap is 0;
6. it is an end-of-month spike.

Three or more points label the transaction impulsive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG

CRITERIA = (
    "c_impulse_cat",
    "c_high_zscore",
    "c_night_or_weekend",
    "c_velocity",
    "c_rapid_repeat",
    "c_eom_spike",
)


def criteria_columns(cfg: Config = DEFAULT_CONFIG) -> dict[str, Column]:
    """The six criteria as 0/1 columns over a feature frame."""
    return {
        "c_impulse_cat": F.col("is_impulse_cat").cast("int"),
        "c_high_zscore": (F.col("amt_zscore") > cfg.zscore_min).cast("int"),
        "c_night_or_weekend": ((F.col("is_night") == 1) | (F.col("is_weekend") == 1)).cast("int"),
        "c_velocity": (F.col("txn_velocity_6h") >= cfg.velocity_min).cast("int"),
        "c_rapid_repeat": F.col("rapid_repeat").cast("int"),
        "c_eom_spike": F.col("eom_spike").cast("int"),
    }


def with_criteria(features: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Add the six criteria columns."""
    return features.withColumns(criteria_columns(cfg))


def with_label(features: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Add impulse_raw_score (0-6) and impulse_label (1 when at least three hold)."""
    crit = criteria_columns(cfg)
    score = sum((c for c in crit.values()), F.lit(0)).cast("int")
    return features.withColumn("impulse_raw_score", score).withColumn(
        "impulse_label", (F.col("impulse_raw_score") >= cfg.label_min_criteria).cast("int")
    )
