"""Card profiles: behaviour counts and shares, model scores and risk tiers.

All profiles are one grouped aggregate per card. Spark splits it into a
partial aggregate before the shuffle and a final one after, so even a card
holding a large share of the rows costs one small partial row per input
partition. Money is summed in whole cents and scores in whole tenths, so sums
are exact and tier boundaries are decided without float error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import round_half_even, sum_money


def risk_tier_from_tenths(sum_tenths: Column, n: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """Tier of an exact mean score given as a sum of tenths over n rows."""
    high = F.lit(int(round(cfg.high_tier * 10)))
    medium = F.lit(int(round(cfg.medium_tier * 10)))
    return (
        F.when(sum_tenths >= high * n, F.lit("HIGH"))
        .when(sum_tenths >= medium * n, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def to_tenths(score: Column) -> Column:
    """A score as a whole number of tenths."""
    return F.round(score * F.lit(10.0)).cast("long")


def top_category_per_card(rows: DataFrame) -> DataFrame:
    """Most frequent category per card; a tie goes to the smallest text."""
    counts = rows.groupBy("card_id", "category").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("category").alias("category")))
    return counts.groupBy("card_id").agg(best.alias("b")).select(
        "card_id",
        F.col("b.category").alias("top_category"),
        (-F.col("b.neg_n")).cast("long").alias("top_category_count"),
    )


def _behaviour_aggs(cfg: Config) -> list[Column]:
    flagged = F.col("impulse_label") == 1
    return [
        F.count(F.lit(1)).alias("total_txn_count"),
        F.sum(F.col("impulse_label")).cast("long").alias("impulse_txn_count"),
        sum_money(F.col("amt")).alias("total_spend"),
        sum_money(F.when(flagged, F.col("amt"))).alias("impulse_spend"),
        F.mode("category", True).alias("top_category"),
        F.avg(F.col("is_night").cast("double")).alias("night_txn_pct"),
        F.avg(F.col("is_weekend").cast("double")).alias("weekend_txn_pct"),
        F.sum(F.col("eom_spike")).cast("long").alias("eom_spike_count"),
        F.sum(F.col("rapid_repeat")).cast("long").alias("rapid_repeat_count"),
    ]


def _ratios(df: DataFrame, cfg: Config) -> DataFrame:
    return df.withColumn(
        "impulse_ratio",
        round_half_even(F.col("impulse_txn_count") / F.col("total_txn_count"), 3),
    ).withColumn(
        "impulse_spend_ratio",
        round_half_even(F.col("impulse_spend") / (F.col("total_spend") + F.lit(cfg.ratio_eps)), 3),
    )


BEHAVIOUR_COLUMNS = (
    "card_id",
    "impulse_txn_count",
    "total_txn_count",
    "total_spend",
    "impulse_spend",
    "top_category",
    "night_txn_pct",
    "weekend_txn_pct",
    "eom_spike_count",
    "rapid_repeat_count",
    "impulse_ratio",
    "impulse_spend_ratio",
)

PROFILE_COLUMNS = (
    "card_id",
    "mean_risk_score",
    "max_risk_score",
    "impulse_txn_count",
    "total_txn_count",
    "total_spend",
    "impulse_spend",
    "top_category",
    "night_txn_pct",
    "weekend_txn_pct",
    "eom_spike_count",
    "rapid_repeat_count",
    "impulse_ratio",
    "impulse_spend_ratio",
    "risk_tier",
)


def card_behaviour_profiles(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per-card counts, spend, top category, timing shares, spikes and repeats."""
    agg = labelled.groupBy("card_id").agg(*_behaviour_aggs(cfg))
    return _ratios(agg, cfg).select(*BEHAVIOUR_COLUMNS)


def card_impulse_profiles(scored: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The profile export: behaviour profile plus mean and highest risk score and tier."""
    tenths = to_tenths(F.col("impulse_risk_score"))
    agg = scored.groupBy("card_id").agg(
        *_behaviour_aggs(cfg),
        F.sum(tenths).alias("_tenths"),
        F.max("impulse_risk_score").alias("max_risk_score"),
    )
    out = _ratios(agg, cfg).withColumn(
        "mean_risk_score", F.col("_tenths") / F.col("total_txn_count") / F.lit(10.0)
    ).withColumn("risk_tier", risk_tier_from_tenths(F.col("_tenths"), F.col("total_txn_count"), cfg))
    return out.select(*PROFILE_COLUMNS)


def risk_tiers_from_scores(scores: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per card of the score export: rows, exact mean and highest score, and tier."""
    tenths = to_tenths(F.col("impulse_risk_score"))
    agg = scores.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(tenths).alias("_tenths"),
        F.max("impulse_risk_score").alias("max_risk_score"),
    )
    return agg.select(
        "cc_num",
        "n_txns",
        (F.col("_tenths") / F.col("n_txns") / F.lit(10.0)).alias("mean_risk_score"),
        "max_risk_score",
        risk_tier_from_tenths(F.col("_tenths"), F.col("n_txns"), cfg).alias("risk_tier"),
    )


def tier_of_mean(mean: Column, cfg: Config = DEFAULT_CONFIG) -> Column:
    """Tier of a stored mean score."""
    return F.when(mean >= cfg.high_tier, F.lit("HIGH")).when(mean >= cfg.medium_tier, F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows of a score export in the columns that the history features read."""
    return scores.select(
        # Numbers only order purchases of the same second, whose order doesn't matter to profiles.
        F.monotonically_increasing_id().alias("txn_id"),
        F.col("cc_num").alias("card_id"),
        F.col("trans_date_trans_time").cast("timestamp_ntz").alias("ts"),
        "amt",
        "category",
        F.lit("nan").alias("gender"),
        "impulse_risk_score",
        "impulse_label",
    )


def profile_differences(stored: DataFrame, recomputed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """One row per card and column in which two profile exports disagree.

    Texts must be equal, numbers may differ by ``tolerance`` times the stored number, or
    by ``tolerance`` where that is below 1. A card that one export lacks has nulls there.
    """
    names = [c for c in PROFILE_COLUMNS if c != "card_id"]
    texts = {"top_category", "risk_tier"}
    both = stored.alias("stored").join(recomputed.alias("again"), "cc_num", "full")
    none = F.lit(None)

    def compared(name: str) -> Column:
        a, b = F.col(f"stored.{name}"), F.col(f"again.{name}")
        if name in texts:
            return F.struct(F.lit(name).alias("figure"), none.cast("double").alias("stored_value"), none.cast("double").alias("recomputed_value"), a.alias("stored_text"), b.alias("recomputed_text"), a.eqNullSafe(b).alias("same"))
        a, b = a.cast("double"), b.cast("double")
        close = F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.lit(1.0), F.abs(a)), F.lit(False))
        return F.struct(F.lit(name).alias("figure"), a.alias("stored_value"), b.alias("recomputed_value"), none.cast("string").alias("stored_text"), none.cast("string").alias("recomputed_text"), (close | a.eqNullSafe(b)).alias("same"))

    return both.select("cc_num", F.inline(F.array(*map(compared, names)))).where(~F.col("same")).drop("same")


def tier_changes(profiles: DataFrame, scores: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cards whose tier by a new run's scores differs from that by their stored mean score.

    Both tiers follow from the means, so the stored tier text doesn't matter.
    """
    mean = F.col("mean_risk_score")
    old = profiles.select("cc_num", tier_of_mean(mean, cfg).alias("old_tier"), mean.alias("old_mean_risk"))
    new = risk_tiers_from_scores(scores, cfg).select(
        "cc_num", F.col("risk_tier").alias("new_tier"), mean.alias("new_mean_risk")
    )
    return old.join(new, "cc_num").filter(F.col("old_tier") != F.col("new_tier"))
