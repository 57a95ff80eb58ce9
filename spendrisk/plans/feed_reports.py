"""Queries over the raw transaction feed that need no model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import epoch_seconds, sum_money
from spendrisk.operators import forecast, profiles, reports, sprees
from spendrisk.operators.forest import category_codes as _category_codes
from spendrisk.operators.history import calendar_columns, card_features, essential_flag, impulse_flag
from spendrisk.operators.rule import CRITERIA, with_criteria, with_label
from spendrisk.plans.common import cleaned, feed, features, labelled
from spendrisk.session import stash
from spendrisk.sources.feed import QUARANTINE_REASONS, clean_feed, clean_transactions, with_reason


def clean_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six cleaned fields of every usable record."""
    return cleaned(spark, data_dir).clean


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records set aside by cleaning, with the reason."""
    return cleaned(spark, data_dir).quarantine


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records set aside per reason, and their share of all records; every
    reason is listed, with 0 when none occurred.

    Records are counted per reason in one aggregate (usable ones under a null
    reason); the total is the sum of those few grouped rows.
    """
    per_reason = with_reason(feed(spark, data_dir)).groupBy(F.col("_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    shares = per_reason.select("reason", "n", total.alias("_all"))
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(QUARANTINE_REASONS)], "reason string, _o int")
    all_records = shares.agg(F.max("_all")).scalar()
    return (
        reasons.join(shares.filter(F.col("reason").isNotNull()), "reason", "left")
        .select(
            "reason",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_records"),
            "_o",
        )
        .withColumn("pct_of_records", F.try_divide(F.col("n_records") * 100.0, all_records))
        .orderBy("_o")
        .drop("_o")
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records, cleaned rows, quarantined records and exact distinct cards of the feed.

    One pass over the feed: usable records are counted and their cards
    counted exactly (distinct aggregation) in the same aggregate.
    """
    reasoned = with_reason(feed(spark, data_dir))
    usable = F.col("_reason").isNull()
    return reasoned.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(usable).alias("n_rows"),
        F.count_distinct(F.when(usable, F.col("cc_num"))).alias("n_cards"),
    ).select(
        "n_records",
        "n_rows",
        (F.col("n_records") - F.col("n_rows")).alias("n_quarantined"),
        "n_cards",
    )


def calendar_features(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Hour, weekday (Monday 0), day, month, weekend/night/late-night/end-of-month flags and epoch seconds per row."""
    clean = cleaned(spark, data_dir).clean
    cols = calendar_columns(F.col("ts"), cfg)
    return clean.select("txn_id", *[c.alias(n) for n, c in cols.items()], epoch_seconds(F.col("ts")).alias("ts_unix"))


def category_flags(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Whether each row's category is an impulse or an essential category (exact text match)."""
    clean = cleaned(spark, data_dir).clean
    return clean.select(
        "txn_id",
        "category",
        impulse_flag(F.col("category"), cfg).alias("is_impulse_cat"),
        essential_flag(F.col("category"), cfg).alias("is_essential_cat"),
    )


def rolling_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each card's last 7 and last 30 amounts, the row included."""
    return features(spark, data_dir).select(
        "txn_id", "card_id", "rolling_mean_7", "rolling_std_7", "rolling_mean_30", "rolling_std_30"
    )


def amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each amount lies from the card's last-30-row mean, in deviations (plus 1e-5)."""
    return features(spark, data_dir).select("txn_id", "card_id", "amt_zscore")


def six_hour_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the card in the six hours up to each row, counting equal times in history order."""
    return features(spark, data_dir).select("txn_id", "card_id", F.col("txn_velocity_6h").cast("long"))


def impulse_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impulse-category share of each card's last ten rows."""
    return features(spark, data_dir).select("txn_id", "card_id", "impulse_cat_ratio_last10")


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds since the card's previous row (0 on its first) and the rapid-repeat flag (under 300 s)."""
    return features(spark, data_dir).select("txn_id", "card_id", "time_since_last_txn", "rapid_repeat")


def end_of_month_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card baseline over days before the 25th and the flag for end-of-month amounts above 1.5 times it."""
    return features(spark, data_dir).select("txn_id", "card_id", "eom_baseline", "eom_spike")


def card_history_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's 1-based position in its card's (time, row) history, and the card's row count."""
    return features(spark, data_dir).select("txn_id", "card_id", "ts", "seq_no", F.col("n_in_card").cast("long"))


def card_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's row count, mean and sample deviation of amount over its whole history."""
    clean = cleaned(spark, data_dir).clean
    return clean.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.avg("amt").alias("card_mean_spend"),
        F.coalesce(F.stddev_samp("amt"), F.lit(0.0)).alias("card_std_spend"),
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers for the distinct categories in code-point order, the model's category feature."""
    return _category_codes(cleaned(spark, data_dir).clean)


def impulse_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six impulse criteria of every row, each 1 or 0."""
    return with_criteria(features(spark, data_dir)).select("txn_id", "card_id", *CRITERIA)


def flag_impulse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core batch job without a model: the rule label of every cleaned row."""
    return labelled(spark, data_dir).select("txn_id", "card_id", "impulse_raw_score", "impulse_label")


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows the rule flags, and what share of all rows."""
    return reports.label_prevalence(labelled(spark, data_dir))


def card_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-card counts, spend, top category, timing shares, spikes, repeats and rounded ratios."""
    return profiles.card_behaviour_profiles(labelled(spark, data_dir))


def top_category_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's most frequent category (ties to the smallest text) and its count."""
    return profiles.top_category_per_card(cleaned(spark, data_dir).clean)


def hourly_spend_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per hour of day for ordinary and for flagged rows (0 where none)."""
    return reports.hourly_spend_by_label(labelled(spark, data_dir))


def category_impulse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories have the highest share of impulsive purchases."""
    return reports.category_impulse_rates(labelled(spark, data_dir)).orderBy(F.desc("impulse_pct"), "category")


def day_of_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount and flagged share per day of month, marking days 25 and later."""
    return reports.day_of_month_profile(labelled(spark, data_dir))


def trigger_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each of six triggers fires, over all rows and over flagged rows."""
    return reports.trigger_rates(labelled(spark, data_dir))


def card_monthly_impulse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card and month: rows, flagged rows, their share, spend and flagged spend."""
    return reports.card_monthly_impulse_rates(labelled(spark, data_dir))


def monthly_category_impulse_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share per calendar month and category."""
    return reports.monthly_category_impulse_rates(labelled(spark, data_dir))


def impulse_rates_by_age(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Flagged share and spend by the cardholder's age at purchase."""
    clean = clean_transactions(feed(spark, data_dir), keep=("dob",))
    return reports.impulse_rates_by_age(with_label(card_features(clean, cfg), cfg))


def buying_sprees(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """When each card's buying sprees began and ended, their purchases, cost and impulsive part."""
    return sprees.buying_sprees(labelled(spark, data_dir, cfg), cfg)


def redelivery_inflation(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each card's purchases, spend and flagged purchases with and without repeated deliveries.

    Of a card's records with one trans_num, the first delivered is the purchase.
    """
    clean = clean_transactions(feed(spark, data_dir), keep=("trans_num",))
    first = F.min("txn_id").over(Window.partitionBy("card_id", "trans_num"))
    # Written once, as features read their rows several times.
    purchases = stash(clean.withColumn("first", first).where("txn_id = first").drop("first", "trans_num"), "purchases")

    def totals(rows: DataFrame, suffix: str) -> DataFrame:
        return with_label(card_features(rows, cfg), cfg).groupBy("card_id").agg(
            F.count(F.lit(1)).alias(f"txn_count{suffix}"),
            sum_money(F.col("amt")).alias(f"spend{suffix}"),
            F.sum("impulse_label").cast("long").alias(f"impulse_count{suffix}"),
        )

    both = totals(clean, "").join(totals(purchases, "_once"), "card_id")
    return both.select("card_id", *[f"{name}{suffix}" for name in ("txn_count", "spend", "impulse_count") for suffix in ("", "_once")])


def forecast_impulse_days(spark: SparkSession, data_dir: str, month: str = "2024-06", cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The chance of an impulsive purchase per card and day of a month, from what was known before it.

    ``had_impulse`` says what came true, by the whole feed.
    """
    clean = clean_transactions(feed(spark, data_dir), keep=("posted_at",))
    first = F.lit(f"{month}-01").cast("date")
    last = spark.range(1).select(F.last_day(first).cast("string")).first()[0]
    known = stash(with_label(card_features(clean.where(F.col("posted_at") < first.cast("timestamp")), cfg), cfg).select("card_id", "ts", "impulse_label"), "known-labels")
    chances = forecast.impulse_day_chances(known, f"{month}-01", last, cfg=cfg)
    labels = with_label(card_features(clean, cfg), cfg)
    came_true = labels.where((F.col("impulse_label") == 1) & F.to_date("ts").between(first, F.last_day(first))).select("card_id", F.to_date("ts").alias("day")).distinct()
    return chances.join(came_true.withColumn("had_impulse", F.lit(1)), ["card_id", "day"], "left").select(
        "card_id", "day", "probability", F.coalesce("had_impulse", F.lit(0)).alias("had_impulse")
    )


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards, 1% relative standard deviation."""
    clean = cleaned(spark, data_dir).clean
    return clean.agg(F.approx_count_distinct("card_id", rsd=0.01).cast("long").alias("n_cards_approx"))


def card_sample_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category shares on the cards whose MD5 starts with 0 or 1 (one in eight).

    Labels are computed over all cards first, so sampled card histories are whole.
    """
    lab = labelled(spark, data_dir)
    sampled = lab.filter(F.substring(F.md5(F.col("card_id").cast("string")), 1, 1).isin("0", "1"))
    return sampled.groupBy("category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        (F.avg(F.col("impulse_label").cast("double")) * 100).alias("impulse_pct"),
        F.count_distinct("card_id").alias("n_cards"),
    )


def first_n_records(raw: DataFrame, n: int) -> DataFrame:
    """The n records with the smallest row_index, found without a global sort."""
    part = F.shiftright("row_index", 20)
    counts = raw.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = counts.withColumn("before", before).filter((F.col("before") < n) & (F.col("before") + F.col("size") >= n)).first()
    if last is None:
        return raw if n > 0 else raw.limit(0)
    # At most 2^20 ids are ranked; the cut is then a plain filter, which skips files.
    inside = raw.filter(F.col("row_index").between(last.part << 20, ((last.part + 1) << 20) - 1))
    cut = inside.select("row_index").orderBy("row_index").limit(n - last.before).agg(F.max("row_index")).first()[0]
    return raw.filter(F.col("row_index") <= cut)


def first_n_transactions(spark: SparkSession, data_dir: str, n: int = 300_000) -> DataFrame:
    """The input cap of the default run: first n records in file order, then cleaned."""
    kept = first_n_records(feed(spark, data_dir), n)
    return clean_transactions(kept).select("txn_id", "card_id", "ts")


def repeated_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """trans_num values held by several records, and whether all copies agree."""
    raw = feed(spark, data_dir)
    compared = [c for c in raw.columns if c not in ("row_index", "posted_at", "trans_num")]
    # All copies agree exactly when the smallest and largest of their rows
    # (as structs of the compared columns, nulls included) are equal.
    signature = F.struct(*[F.col(c) for c in compared])
    repeated = raw.groupBy("trans_num").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("trans_num")
    grouped = raw.join(repeated, "trans_num", "left_semi").groupBy("trans_num").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("row_index").alias("first_row_index"),
        F.max("row_index").alias("last_row_index"),
        F.min(signature).alias("_lo"),
        F.max(signature).alias("_hi"),
    )
    return grouped.select(
        "trans_num",
        "n_records",
        "first_row_index",
        "last_row_index",
        F.col("_lo").eqNullSafe(F.col("_hi")).cast("int").alias("identical"),
    )
