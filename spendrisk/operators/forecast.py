"""The chance that a card makes an impulsive purchase on each day to come.

Each card has a daily rate, learned from its days so far, of which recent ones weigh
more; cards with a short history lean towards the average card. Days of the week and
the end of the month raise or lower the rate as they do over all cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG


def impulse_day_chances(labelled: DataFrame, first_day: str, last_day: str, half_life: float = 120.0, lean: float = 5.0, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """card_id, day and probability for every card of ``labelled`` and every day from ``first_day`` to ``last_day``.

    ``labelled`` has card_id, ts and impulse_label of the purchases known so far. A day
    ``half_life`` days ago weighs half as much as yesterday, and the average card joins in
    with the weight of ``lean`` days. Purchases dated ``first_day`` or later count as the day before.
    """
    start = F.lit(first_day).cast("date")
    day = F.least(F.to_date("ts"), F.date_sub(start, 1))
    days = labelled.groupBy("card_id", day.alias("day")).agg(F.max("impulse_label").alias("hit"))
    kind = lambda d: [F.weekday(d).alias("weekday"), (F.dayofmonth(d) >= cfg.end_of_month_day).alias("late")]
    # The weights of all days from the first to yesterday are a geometric series.
    fade = 0.5 ** (1 / half_life)
    weight = F.pow(F.lit(fade), F.date_diff(start, F.col("day")) - 1)
    cards = days.groupBy("card_id").agg(
        F.sum(F.when(F.col("hit") == 1, weight).otherwise(0.0)).alias("hits"),
        ((1 - F.pow(F.lit(fade), F.date_diff(start, F.min("day")))) / (1 - fade)).alias("seen"),
    )
    average = cards.agg(F.try_divide(F.sum("hits"), F.sum("seen"))).scalar()
    rate = (F.col("hits") + lean * average) / (F.col("seen") + lean)

    # How often each kind of day has an impulsive purchase, against all days.
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.date_sub(start, 1))).alias("day")).groupBy(*kind("day")).agg(F.count("*").alias("n_days"))
    hits = days.where("hit = 1").groupBy(*kind("day")).agg(F.count("*").alias("n_hits"))
    totals = hits.agg(F.sum("n_hits")).scalar() / calendar.agg(F.sum("n_days")).scalar()
    lifts = calendar.join(hits, ["weekday", "late"], "left").select("weekday", "late", ((F.coalesce("n_hits", F.lit(0)) + totals) / (F.col("n_days") + 1) / totals).alias("lift"))

    coming = cards.select("card_id", rate.alias("rate"), F.explode(F.sequence(start, F.lit(last_day).cast("date"))).alias("day"))
    expected = F.col("rate") * F.coalesce("lift", F.lit(1.0))
    return coming.withColumns({c: k for c, k in zip(("weekday", "late"), kind("day"))}).join(F.broadcast(lifts), ["weekday", "late"], "left").select(
        "card_id", "day", F.round(F.coalesce(1 - F.exp(-expected), F.lit(0.0)), 9).alias("probability")
    )
