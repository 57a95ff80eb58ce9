"""Queries over the saved exports: transaction scores and card risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import mask_card
from spendrisk.operators import evaluation, nudges, profiles, reports
from spendrisk.operators.history import card_features
from spendrisk.plans.common import labelled, table
from spendrisk.sources.exports import read_profile_table, read_score_table


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_score_table(spark, f"{data_dir.rstrip('/')}/txn_scores.parquet")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profile_table(spark, f"{data_dir.rstrip('/')}/card_risk_profiles.parquet")


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards per exact risk tier of the profile export; absent tiers show 0."""
    return reports.tier_counts(spark, _profiles(spark, data_dir))


def risk_score_histogram(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Fifty equal-width bins over the observed score range of the score export."""
    return reports.risk_score_histogram(spark, _scores(spark, data_dir), cfg.histogram_bins)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the dashboard from the two exports, as one row."""
    return reports.dashboard_kpis(_scores(spark, data_dir), _profiles(spark, data_dir))


def monthly_impulse_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of exported rows per month, one decimal, months ascending."""
    return reports.monthly_impulse_trend(_scores(spark, data_dir))


def export_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share per category of the exported rows, one decimal, highest first."""
    return reports.export_category_rates(_scores(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered label and value arrays for the monthly, category and tier charts."""
    return reports.chart_series(spark, _scores(spark, data_dir), _profiles(spark, data_dir))


def risk_tiers_from_scores(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per card of the score export: rows, exact mean and highest score, and tier."""
    return profiles.risk_tiers_from_scores(_scores(spark, data_dir), cfg)


TOP_CARD_COLUMNS = ("cc_num", "mean_risk_score", "risk_tier", "impulse_ratio", "total_spend", "impulse_spend", "top_category")


def top_risk_cards_of(profile_df: DataFrame, k: int) -> DataFrame:
    """The k profiles with the highest mean score (ties to the lower card), ranked."""
    order = [F.desc("mean_risk_score"), F.asc("cc_num")]
    return reports.ranked(profile_df, order, k).select("rank", *TOP_CARD_COLUMNS)


def top_risk_cards(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The ten profiles with the highest mean risk score."""
    return top_risk_cards_of(_profiles(spark, data_dir), cfg.top_cards)


def watchlist_of(profile_df: DataFrame, short: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The riskiest profiles with a shortened card number and one-line advice."""
    order = [F.desc("mean_risk_score"), F.asc("cc_num")]
    top = reports.ranked(profile_df, order, cfg.watchlist_size)
    return nudges.attach_short_nudge(top, short).select(
        "rank",
        mask_card(F.col("cc_num"), cfg.mask_keep_chars).alias("card_masked"),
        "risk_tier",
        "mean_risk_score",
        (F.col("impulse_ratio") * 100).alias("impulse_pct"),
        "total_spend",
        "nudge",
    ).orderBy("rank")


def risk_watchlist(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The dashboard's five riskiest cards with a shortened card number and one-line advice."""
    return watchlist_of(_profiles(spark, data_dir), table(spark, data_dir, "short_nudges"), cfg)


def sample_nudge_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example card (the lowest HIGH-tier card, else the lowest card) with its three messages."""
    chosen = nudges.sample_card(_profiles(spark, data_dir))
    catalogue = table(spark, data_dir, "nudge_catalogue")
    return (
        nudges.attach_nudges(chosen, catalogue)
        .select(
            "cc_num",
            "risk_tier",
            F.col("nudge_no").cast("int"),
            "nudge",
            "mean_risk_score",
            (F.col("impulse_ratio") * 100).alias("impulse_pct"),
        )
        .orderBy("nudge_no")
    )


def nudge_tier_changes(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cards that a new scoring run moves to another tier, with the advice of that tier."""
    changed = profiles.tier_changes(_profiles(spark, data_dir), _scores(spark, data_dir), cfg)
    advice = nudges.attach_nudges(
        changed.withColumn("risk_tier", F.col("new_tier")), table(spark, data_dir, "nudge_catalogue")
    )
    return advice.select(
        "cc_num", "old_tier", "new_tier", "old_mean_risk", "new_mean_risk", F.col("nudge_no").cast("int"), "nudge"
    )


def personal_recommendations(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Every card's tier, the trigger behind its impulsive purchases and the tier's messages."""
    causes = reports.key_triggers(labelled(spark, data_dir, cfg), cfg).withColumnRenamed("card_id", "cc_num")
    catalogue = table(spark, data_dir, "nudge_catalogue").groupBy("risk_tier").agg(F.array_sort(F.collect_list(F.struct("nudge_no", "nudge"))).alias("messages"))
    cards = _profiles(spark, data_dir).select("cc_num", profiles.tier_of_mean(F.col("mean_risk_score"), cfg).alias("risk_tier"))
    return cards.join(causes, "cc_num", "left").join(F.broadcast(catalogue), "risk_tier", "left").select(
        "cc_num",
        "risk_tier",
        F.coalesce("impulse_count", F.lit(0)).cast("long").alias("impulse_count"),
        "key_trigger",
        "trigger_pct",
        F.coalesce(F.col("messages.nudge"), F.array().cast("array<string>")).alias("nudges"),
    )


def reconcile_exports(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Card figures in which the stored profiles disagree with the score export."""
    rows = card_features(profiles.scored_rows(_scores(spark, data_dir)), cfg)
    recomputed = profiles.card_impulse_profiles(rows, cfg).withColumnRenamed("card_id", "cc_num")
    return profiles.profile_differences(_profiles(spark, data_dir), recomputed)


def card_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with its tier's ordered messages; unknown tiers take the LOW messages."""
    catalogue = table(spark, data_dir, "nudge_catalogue")
    return nudges.attach_nudges(_profiles(spark, data_dir), catalogue).select(
        "cc_num", "risk_tier", F.col("nudge_no").cast("int"), "nudge"
    )


def card_short_nudges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with the one-line advice of its exact tier, or the empty string."""
    short = table(spark, data_dir, "short_nudges")
    return nudges.attach_short_nudge(_profiles(spark, data_dir), short).select("cc_num", "risk_tier", "nudge")


def export_classification_report(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Precision, recall and F1 of the exported scores, predicting impulsive above 50."""
    scores = _scores(spark, data_dir).withColumn(
        "prediction", (F.col("impulse_risk_score") > cfg.score_threshold).cast("int")
    )
    return evaluation.classification_report(scores)


def export_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the exported scores; ties count one half."""
    return evaluation.roc_auc_exact(_scores(spark, data_dir))


def export_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the exported scores: the origin, then one per distinct score descending."""
    return evaluation.roc_curve(spark, _scores(spark, data_dir))


def approx_export_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve over 1,000 score bins, within 0.005 of the exact area."""
    return evaluation.roc_auc_binned(_scores(spark, data_dir))


def card_risk_drift(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per card and month of the score export: rows, exact mean score, highest
    score and the tier of the month's mean, to follow cards between tiers."""
    scores = _scores(spark, data_dir)
    tenths = profiles.to_tenths(F.col("impulse_risk_score"))
    agg = scores.groupBy("cc_num", reports.month_of(F.col("trans_date_trans_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.sum(tenths).alias("_tenths"),
        F.max("impulse_risk_score").alias("max_risk_score"),
    )
    return agg.select(
        "cc_num",
        "month",
        "n_txns",
        (F.col("_tenths") / F.col("n_txns") / F.lit(10.0)).alias("mean_risk_score"),
        "max_risk_score",
        profiles.risk_tier_from_tenths(F.col("_tenths"), F.col("n_txns"), cfg).alias("risk_tier"),
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-label share per ten-point band of the exported risk score.

    A score of s falls in band min(floor(s / 10), 9), so 100 is in the top
    band. All ten bands are listed; an empty band has n 0 and null shares.
    """
    scores = _scores(spark, data_dir)
    band = F.least(F.floor(F.col("impulse_risk_score") / 10), F.lit(9)).cast("int")
    stats = scores.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(F.col("impulse_label").cast("double")) * 100).alias("impulse_pct"),
        F.avg("impulse_risk_score").alias("mean_score"),
    )
    grid = spark.range(10).select(F.col("id").cast("int").alias("band"))
    return (
        grid.join(stats, "band", "left")
        .select(
            "band",
            (F.col("band") * 10.0).alias("band_lo"),
            (F.col("band") * 10.0 + 10.0).alias("band_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
            "impulse_pct",
            "mean_score",
        )
        .orderBy("band")
    )


PERCENTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and upper percentiles of the exported scores (Greenwald-Khanna sketch)."""
    scores = _scores(spark, data_dir)
    values = F.percentile_approx("impulse_risk_score", list(PERCENTILES), 10000)
    wide = scores.agg(values.alias("v"))
    return wide.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in PERCENTILES]).alias("p"), F.col("v").alias("score"))
        )
    ).select(F.col("p").cast("double"), F.col("score").cast("double"))
