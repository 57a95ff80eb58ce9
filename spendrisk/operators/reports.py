"""Report tables behind the charts: grouped and global aggregates.

Each report is one aggregate, which Spark runs as a partial aggregate before
the shuffle and a final one after; the grouping keys (hour, day, category,
month, tier, bin) have few values, so the shuffles carry almost nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG, RISK_TIERS
from spendrisk.functions import percent, sum_money, to_cents

# Trigger name and the flag column that fires it.
TRIGGER_FLAGS = (
    ("night", "is_night"),
    ("weekend", "is_weekend"),
    ("eom_spike", "eom_spike"),
    ("rapid_repeat", "rapid_repeat"),
)


def month_of(ts):
    """Calendar month of a timestamp as yyyy-MM."""
    return F.date_format(ts, "yyyy-MM")


def label_prevalence(labelled: DataFrame) -> DataFrame:
    """Flagged rows and their share of all rows."""
    return labelled.agg(
        F.coalesce(F.sum("impulse_label"), F.lit(0)).cast("long").alias("impulse_txns"),
        (F.avg(F.col("impulse_label").cast("double")) * 100).alias("impulse_pct"),
    )


def hourly_spend_by_label(labelled: DataFrame) -> DataFrame:
    """Mean amount per hour for label 0 and label 1 rows; 0 where an hour has none."""
    lab = F.col("impulse_label")
    return labelled.groupBy("hour").agg(
        F.coalesce(F.avg(F.when(lab == 0, F.col("amt"))), F.lit(0.0)).alias("normal_avg_amt"),
        F.coalesce(F.avg(F.when(lab == 1, F.col("amt"))), F.lit(0.0)).alias("impulse_avg_amt"),
    ).select(F.col("hour").cast("int"), "normal_avg_amt", "impulse_avg_amt")


def category_impulse_rates(labelled: DataFrame) -> DataFrame:
    """Flagged share and row count per category."""
    return labelled.groupBy("category").agg(
        (F.avg(F.col("impulse_label").cast("double")) * 100).alias("impulse_pct"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def day_of_month_profile(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Mean amount and flagged share per day of month, with the end-of-month mark."""
    return labelled.groupBy("day").agg(
        F.avg("amt").alias("avg_amt"),
        (F.avg(F.col("impulse_label").cast("double")) * 100).alias("impulse_pct"),
    ).select(
        F.col("day").cast("int"),
        "avg_amt",
        "impulse_pct",
        (F.col("day") >= cfg.end_of_month_day).cast("int").alias("is_end_of_month"),
    )


def triggers_of(cfg: Config = DEFAULT_CONFIG) -> list[tuple[str, Column]]:
    """The six triggers by name, in order, and whether each fires for a row."""
    return [(name, F.col(flag) == 1) for name, flag in TRIGGER_FLAGS] + [
        ("high_zscore", F.col("amt_zscore") > cfg.zscore_min),
        ("impulse_category", F.col("is_impulse_cat") == 1),
    ]


def key_triggers(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per card: flagged rows and the trigger that most sets them apart from all its rows.

    That is the trigger whose share of the flagged rows exceeds its share of all rows
    the most; ties go to the larger share of the flagged rows, then to the earlier
    trigger. Shares are compared in whole numbers. Null for a card without flagged rows.
    """
    triggers = triggers_of(cfg)
    flagged = F.col("impulse_label") == 1
    counts = labelled.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged).alias("impulse_count"),
        *[F.count_if(fires).alias(f"{name}_all") for name, fires in triggers],
        *[F.count_if(fires & flagged).alias(f"{name}_impulse") for name, fires in triggers],
    )
    whole = lambda column: F.col(column).cast("decimal(18,0)")
    ranked = [
        F.struct(
            (whole(f"{name}_impulse") * whole("n") - whole(f"{name}_all") * whole("impulse_count")).alias("lead"),
            F.col(f"{name}_impulse").alias("fired"),
            F.lit(-place).alias("place"),
            F.lit(name).alias("name"),
        )
        for place, (name, _) in enumerate(triggers)
    ]
    best = F.when(F.col("impulse_count") > 0, F.array_max(F.array(*ranked)))
    return counts.select("card_id", "impulse_count", best["name"].alias("key_trigger"), F.try_divide(best["fired"] * 100.0, F.col("impulse_count")).alias("trigger_pct"))


def trigger_rates(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """How often six triggers fire, over all rows and over flagged rows."""
    triggers = triggers_of(cfg)
    flagged = F.col("impulse_label") == 1
    aggs = []
    for name, cond in triggers:
        fire = F.when(cond, 1.0).otherwise(0.0)
        aggs.append((F.avg(fire) * 100).alias(f"{name}__all"))
        aggs.append((F.avg(F.when(flagged, fire)) * 100).alias(f"{name}__imp"))
    wide = labelled.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("trigger"),
                F.col(f"{name}__all").alias("pct_all"),
                F.col(f"{name}__imp").alias("pct_impulse"),
            )
            for name, _ in triggers
        ]
    )
    return wide.select(F.inline(rows))


def card_monthly_impulse_rates(labelled: DataFrame) -> DataFrame:
    """Per card and month: rows, flagged rows, share, spend and flagged spend in cents-exact sums."""
    flagged = F.col("impulse_label") == 1
    return labelled.groupBy("card_id", month_of(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("impulse_label").cast("long").alias("impulse_count"),
        sum_money(F.col("amt")).alias("spend"),
        sum_money(F.when(flagged, F.col("amt"))).alias("impulse_spend"),
    ).select(
        "card_id",
        "month",
        "txn_count",
        "impulse_count",
        (F.col("impulse_count") * 100.0 / F.col("txn_count")).alias("impulse_pct"),
        "spend",
        "impulse_spend",
    )


def monthly_category_impulse_rates(labelled: DataFrame) -> DataFrame:
    """Rows, flagged rows and their share per month and category."""
    return labelled.groupBy(month_of(F.col("ts")).alias("month"), "category").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("impulse_label").cast("long").alias("impulse_count"),
    ).withColumn("impulse_pct", F.col("impulse_count") * 100.0 / F.col("txn_count"))


# Reports over the exports -------------------------------------------------


def age_at(dob: Column, ts: Column) -> Column:
    """Completed years from a birth date, written yyyy-MM-dd, to a purchase.

    Null for a missing or invalid date and for one after the purchase. A person
    born on 29 February completes a year on 1 March in common years.
    """
    born = F.when(dob.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), dob.try_cast("date"))
    before_birthday = F.month(ts) * 100 + F.dayofmonth(ts) < F.month(born) * 100 + F.dayofmonth(born)
    return F.when(born <= F.to_date(ts), F.year(ts) - F.year(born) - before_birthday.cast("int")).cast("int")


def impulse_rates_by_age(labelled: DataFrame) -> DataFrame:
    """Cards, rows, flagged share and spend per age of the cardholder at purchase.

    ``labelled`` carries ``dob``. Rows are first summed per age and card, so that
    counting the cards needs no second pass over the rows.
    """
    flagged = F.col("impulse_label") == 1
    cents = to_cents(F.col("amt"))
    large = F.when(cents.isNull(), F.col("amt"))  # too large for whole cents
    total = lambda cents, large: F.coalesce(F.sum(cents), F.lit(0)) / 100.0 + F.coalesce(F.sum(large), F.lit(0.0))
    per_card = labelled.groupBy(age_at(F.col("dob"), F.col("ts")).alias("age"), "card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(flagged).alias("n_flagged"),
        F.sum(cents).alias("cents"),
        F.sum(F.when(flagged, cents)).alias("flagged_cents"),
        F.sum(large).alias("large"),
        F.sum(F.when(flagged, large)).alias("flagged_large"),
    )
    return per_card.groupBy("age").agg(
        F.count(F.lit(1)).alias("n_cards"),
        F.sum("n").alias("txn_count"),
        F.sum("n_flagged").alias("impulse_count"),
        (F.sum("n_flagged") * 100.0 / F.sum("n")).alias("impulse_pct"),
        total("cents", "large").alias("spend"),
        total("flagged_cents", "flagged_large").alias("impulse_spend"),
    )


def tier_counts(spark: SparkSession, profiles: DataFrame) -> DataFrame:
    """Cards per tier of the profile export; absent tiers show 0."""
    tiers = spark.createDataFrame([(t, i) for i, t in enumerate(RISK_TIERS)], "risk_tier string, _order int")
    counts = profiles.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("n_cards"))
    return (
        tiers.join(counts, "risk_tier", "left")
        .select("risk_tier", F.coalesce(F.col("n_cards"), F.lit(0)).cast("long").alias("n_cards"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


def risk_score_histogram(spark: SparkSession, scores: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins spanning the observed scores; the maximum is in the last bin."""
    stats = scores.agg(F.min("impulse_risk_score").alias("lo"), F.max("impulse_risk_score").alias("hi"))
    lo0 = stats.select("lo").scalar()
    hi0 = stats.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / F.lit(float(bins))
    binned = scores.select(
        F.least(F.floor((F.col("impulse_risk_score") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
            (lo + F.col("bin") * width).alias("bin_hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
        .filter(lo0.isNotNull())
        .orderBy("bin")
    )


def dashboard_kpis(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Headline figures from the two exports, as one row."""
    tier = F.col("risk_tier")
    prof = profiles.agg(
        F.count_if(tier == "HIGH").cast("long").alias("high_cards"),
        F.count_if(tier == "MEDIUM").cast("long").alias("medium_cards"),
        F.count_if(tier == "LOW").cast("long").alias("low_cards"),
        (F.avg("impulse_ratio") * 100).alias("avg_impulse_rate"),
    )
    flagged = F.col("impulse_label") == 1
    txn = scores.agg(
        F.count(F.lit(1)).alias("total_txns"),
        F.count_if(flagged).cast("long").alias("impulse_txns"),
        sum_money(F.when(flagged, F.col("amt"))).alias("impulse_spend"),
        sum_money(F.col("amt")).alias("total_spend"),
    )
    return txn.select(
        "total_txns",
        "impulse_txns",
        prof.select("avg_impulse_rate").scalar().alias("avg_impulse_rate"),
        prof.select("high_cards").scalar().alias("high_cards"),
        prof.select("medium_cards").scalar().alias("medium_cards"),
        prof.select("low_cards").scalar().alias("low_cards"),
        "impulse_spend",
        "total_spend",
        F.when(F.col("total_spend") != 0, F.col("impulse_spend") * 100.0 / F.col("total_spend")).alias(
            "impulse_spend_pct"
        ),
    )


def monthly_impulse_trend(scores: DataFrame) -> DataFrame:
    """Flagged share per month of a score export, rounded half to even at one decimal."""
    return (
        scores.groupBy(month_of(F.col("trans_date_trans_time")).alias("month"))
        .agg(
            F.sum("impulse_label").cast("long").alias("impulse_count"),
            F.count(F.lit(1)).alias("total_count"),
        )
        .withColumn("impulse_pct", percent(F.col("impulse_count"), F.col("total_count")))
        .orderBy("month")
    )


def export_category_rates(scores: DataFrame) -> DataFrame:
    """Flagged share per category of a score export, one decimal, highest first."""
    return (
        scores.groupBy("category")
        .agg(
            F.sum("impulse_label").alias("_flagged"),
            F.count(F.lit(1)).alias("txn_count"),
        )
        .select("category", percent(F.col("_flagged"), F.col("txn_count")).alias("impulse_pct"), "txn_count")
        .orderBy(F.desc("impulse_pct"), F.asc("category"))
    )


def chart_series(spark: SparkSession, scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ordered label and value arrays for the monthly, category and tier charts.

    Months, categories and tiers have few distinct values, so each series is
    collected into one array by an aggregate and sorted inside the array.
    """
    monthly = monthly_impulse_trend(scores).agg(
        F.array_sort(F.collect_list(F.struct("month", "impulse_pct"))).alias("m")
    )
    cats = export_category_rates(scores).agg(
        F.array_sort(
            F.collect_list(
                F.struct((-F.col("impulse_pct")).alias("k"), F.col("category"), F.col("impulse_pct"))
            )
        ).alias("c")
    )
    tiers = tier_counts(spark, profiles).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.array_position(F.array(*[F.lit(t) for t in RISK_TIERS]), F.col("risk_tier")).alias("k"),
                    F.col("n_cards"),
                )
            )
        ).alias("t")
    )
    def series(frame: DataFrame, col: str, field: str):
        return frame.select(F.transform(col, lambda x: x[field])).scalar()

    return spark.range(1).select(
        series(monthly, "m", "month").alias("month_labels"),
        series(monthly, "m", "impulse_pct").alias("month_values"),
        series(cats, "c", "category").alias("category_labels"),
        series(cats, "c", "impulse_pct").alias("category_values"),
        series(tiers, "t", "n_cards").alias("tier_values"),
    )


def ranked(df: DataFrame, order_cols: list, k: int) -> DataFrame:
    """The first k rows in the given order, with rank 1..k.

    Spark plans the limited sort as a per-partition top-k followed by a merge
    of at most k rows per partition.
    """
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
