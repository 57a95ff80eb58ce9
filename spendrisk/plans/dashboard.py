"""Dashboard job: headline figures, chart data and the watchlist as one row.

It reads only the two saved exports (with declared schemas) and the short
advice lines, so it can run apart from the scoring job. Each JSON field is an
array of objects in the row order of its report; the arrays are built by an
aggregate over the report rows, which are few (months, categories, five cards).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.operators import reports
from spendrisk.plans.common import table, work_dir
from spendrisk.plans.export_reports import watchlist_of
from spendrisk.plans.model_jobs import score_feed
from spendrisk.sources.exports import read_profiles, read_scores
from spendrisk.sources.feed import read_feed_csv


def _json_rows(report: DataFrame, order: list, columns: list[str]) -> DataFrame:
    """One row holding the report's rows as a JSON array of objects, in order."""
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.struct(*columns).alias("row"))
    return report.agg(F.to_json(F.transform(F.array_sort(F.collect_list(keyed)), lambda x: x["row"]), {"ignoreNullFields": "false"}).alias("j"))


def dashboard_data(spark: SparkSession, scores: DataFrame, profiles: DataFrame, short: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Dashboard figures, JSON series and watchlist from export frames, as one row."""
    kpis = reports.dashboard_kpis(scores, profiles)
    monthly = _json_rows(
        reports.monthly_impulse_trend(scores), [F.col("month")], ["month", "impulse_count", "total_count", "impulse_pct"]
    )
    category = _json_rows(
        reports.export_category_rates(scores),
        [-F.col("impulse_pct"), F.col("category")],
        ["category", "impulse_pct", "txn_count"],
    )
    watch = _json_rows(
        watchlist_of(profiles, short, cfg),
        [F.col("rank")],
        ["rank", "card_masked", "risk_tier", "mean_risk_score", "impulse_pct", "total_spend", "nudge"],
    )
    return kpis.select(
        "*",
        monthly.select("j").scalar().alias("monthly_json"),
        category.select("j").scalar().alias("category_json"),
        F.to_json(F.array("high_cards", "medium_cards", "low_cards")).alias("tier_json"),
        watch.select("j").scalar().alias("watchlist_json"),
    )


def build_dashboard(
    spark: SparkSession,
    scores_path: str,
    profiles_path: str,
    short: DataFrame,
    out_path: str,
    cfg: Config = DEFAULT_CONFIG,
    fmt: str = "parquet",
) -> DataFrame:
    """Compute the page data from saved exports and write it as one JSON line.

    ``fmt`` is the format of the exports, ``parquet`` or ``csv``.
    """
    data = dashboard_data(spark, read_scores(spark, scores_path, fmt), read_profiles(spark, profiles_path, fmt), short, cfg)
    data.coalesce(1).write.mode("overwrite").json(out_path)
    return spark.read.schema(data.schema).json(out_path)


def build_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard page data from the saved exports in a data folder."""
    root = data_dir.rstrip("/")
    return build_dashboard(
        spark,
        f"{root}/txn_scores.parquet",
        f"{root}/card_risk_profiles.parquet",
        table(spark, data_dir, "short_nudges"),
        f"{work_dir(spark, 'dashboard')}/page_data",
    )


def score_csv_to_dashboard(
    spark: SparkSession, feed_path: str, short: DataFrame, out_dir: str, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Score a CSV feed, save both exports as CSV and build the page data from those files."""
    run = score_feed(spark, read_feed_csv(spark, feed_path), out_dir, cfg, fmt="csv")
    return build_dashboard(spark, run.scores_path, run.profiles_path, short, f"{out_dir}/page_data", cfg, fmt="csv")
