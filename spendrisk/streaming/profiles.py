"""The profile of every card, kept current as scored transactions arrive in any order.

What a profile counts is kept per card in a form that can be added up: numbers of rows,
money in cents, scores in tenths, rows per category and rows per amount late in the month.
A batch adds its own sums to those of its cards and reads no earlier transaction.

Rapid repeats depend on a card's purchases around each other. Per card and stretch of
five minutes the number of purchases, the first and the last are kept: within a stretch
all but the first follow closely, and the first does if the stretch before ended less than
five minutes earlier. So new purchases matter only to their own stretch and the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import epoch_seconds, round_half_even, to_cents
from spendrisk.operators.history import calendar_columns
from spendrisk.operators.profiles import PROFILE_COLUMNS, risk_tier_from_tenths, to_tenths
from spendrisk.session import stash, temporary_tables
from spendrisk.streaming.tables import KeyedTable

#: Sums per card, each of which adds up over batches.
SUMS = {
    "total_txn_count": "bigint", "impulse_txn_count": "bigint", "cents": "decimal(38,0)", "large": "double",
    "impulse_cents": "decimal(38,0)", "impulse_large": "double", "tenths": "bigint", "nights": "bigint",
    "weekends": "bigint", "early_rows": "bigint", "early_cents": "decimal(38,0)", "early_large": "double", "repeats": "bigint",
}
COUNTS = {"categories": "string", "late_amounts": "double"}


def _added(a: Column, b: Column) -> Column:
    """Two maps of counts as one."""
    return F.map_zip_with(a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))


class ProfileStore:
    """The summaries of one stream of scores, in folders below ``root``."""

    def __init__(self, spark: SparkSession, root: str, cfg: Config = DEFAULT_CONFIG):
        self.cfg = cfg
        columns = [f"{name} {kind}" for name, kind in SUMS.items()] + [f"{name} map<{kind},bigint>" for name, kind in COUNTS.items()]
        self.cards = KeyedTable(spark, f"{root}/cards", "card_id bigint", ", ".join([*columns, "max_risk_score double"]))
        # Folders by day, so that a batch reads only the days around its purchases.
        self.stretches = KeyedTable(spark, f"{root}/stretches", "day bigint, card_id bigint, stretch bigint", "n bigint, first bigint, last bigint", by=("day",))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a batch of scored rows (card_id, ts, amt, category, impulse_risk_score, impulse_label)."""
        for table in (self.cards, self.stretches):
            table.fold_before(batch_id)
        with temporary_tables():
            repeats = self._add_stretches(rows, batch_id)
            new = stash(self._sums(rows).join(repeats, "card_id"), "new-sums")
            known = self.cards.current(batch_id).join(new.select("card_id"), "card_id", "left_semi")
            both = new.alias("new").join(known.alias("known"), "card_id", "left")
            zero = {"double": 0.0}
            sums = [(F.col(f"new.{c}") + F.coalesce(f"known.{c}", F.lit(zero.get(kind, 0)))).cast(kind).alias(c) for c, kind in SUMS.items()]
            counts = [F.coalesce(_added(F.col(f"new.{c}"), F.col(f"known.{c}")), f"new.{c}").alias(c) for c in COUNTS]
            self.cards.put(both.select("card_id", *sums, *counts, F.greatest("new.max_risk_score", "known.max_risk_score").alias("max_risk_score")), batch_id)

    def _sums(self, rows: DataFrame) -> DataFrame:
        """The sums of the rows alone, one row per card, without repeats."""
        times = calendar_columns(F.col("ts"), self.cfg)
        early, flagged = times["is_end_of_month"] == 0, F.col("impulse_label") == 1
        cents = to_cents(F.col("amt"))
        large = F.when(cents.isNull(), F.col("amt"))  # too large for whole cents
        total = lambda value, zero=0: F.coalesce(F.sum(value), F.lit(zero))
        sums = rows.groupBy("card_id").agg(
            F.count(F.lit(1)).alias("total_txn_count"),
            F.count_if(flagged).alias("impulse_txn_count"),
            total(cents).alias("cents"),
            total(large, 0.0).alias("large"),
            total(F.when(flagged, cents)).alias("impulse_cents"),
            total(F.when(flagged, large), 0.0).alias("impulse_large"),
            F.sum(to_tenths(F.col("impulse_risk_score"))).alias("tenths"),
            F.sum(times["is_night"]).alias("nights"),
            F.sum(times["is_weekend"]).alias("weekends"),
            F.count_if(early).alias("early_rows"),
            total(F.when(early, cents)).alias("early_cents"),
            total(F.when(early, large), 0.0).alias("early_large"),
            F.max("impulse_risk_score").alias("max_risk_score"),
        )

        def counted(rows: DataFrame, key: str, name: str) -> DataFrame:
            per_key = rows.groupBy("card_id", F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
            return per_key.groupBy("card_id").agg(F.map_from_entries(F.collect_list(F.struct("key", "n"))).alias(name))

        late = counted(rows.where(~early), "amt", "late_amounts")
        nothing = F.create_map().cast("map<double,bigint>")
        return sums.join(counted(rows, "category", "categories"), "card_id").join(late, "card_id", "left").withColumn("late_amounts", F.coalesce("late_amounts", nothing))

    def _add_stretches(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store the purchases per stretch; returns how many more follow closely, per card."""
        span = self.cfg.rapid_repeat_seconds
        second = epoch_seconds(F.col("ts"))
        stretch = F.floor(second / span)
        day = F.floor(F.col("stretch") * span / 86_400)
        new = rows.groupBy("card_id", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("n"), F.min(second).alias("first"), F.max(second).alias("last"))
        new = stash(new.withColumn("day", day), "new-stretches")
        around = new.select("card_id", F.explode(F.array(*[F.col("stretch") + k for k in (-1, 0, 1)])).alias("stretch")).distinct()
        around = around.withColumn("day", day)
        days = [r.day for r in around.select("day").distinct().collect()]
        keys = ["day", "card_id", "stretch"]
        known = stash(self.stretches.current(batch_id).where(F.col("day").isin(days)).join(around, keys, "left_semi"), "known-stretches")
        merged = known.unionByName(new).groupBy(*keys).agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        merged = stash(merged, "merged-stretches")
        self.stretches.put(merged.join(new, keys, "left_semi"), batch_id)

        def following(table: DataFrame) -> DataFrame:
            before = table.select("card_id", (F.col("stretch") + 1).alias("stretch"), F.col("last").alias("ended"))
            close = F.coalesce((F.col("first") - F.col("ended") < span).cast("long"), F.lit(0))
            return table.join(before, ["card_id", "stretch"], "left").select("card_id", (F.col("n") - 1 + close).alias("repeats"))

        change = following(merged).union(following(known).select("card_id", -F.col("repeats")))
        return change.groupBy("card_id").agg(F.sum("repeats").alias("repeats"))

    def profiles(self) -> DataFrame:
        """The current profile export."""
        cfg, n = self.cfg, F.col("total_txn_count")
        money = lambda name: F.col(f"{name}cents") / F.lit(100.0) + F.col(f"{name}large")
        level = money("early_") / F.col("early_rows") * (cfg.spike_num / cfg.spike_den)
        # Whole cents decide wherever the mean's last digits could.
        above = lambda amount: F.coalesce(
            F.when(
                (F.abs(amount - level) < 1e-6) & (F.abs(level) < 1e9),
                to_cents(amount).try_cast("decimal(18,0)") * F.col("early_rows") * cfg.spike_den > F.col("early_cents").try_cast("decimal(28,0)") * cfg.spike_num,
            ).otherwise(amount > level),
            F.lit(False),
        )
        spikes = F.aggregate(F.map_entries("late_amounts"), F.lit(0).cast("long"), lambda total, e: total + F.when(above(e["key"]), e["value"]).otherwise(0))
        most = F.array_min(F.transform(F.map_entries("categories"), lambda e: F.struct((-e["value"]).alias("n"), e["key"].alias("category"))))
        made = self.cards.current().withColumns(
            {
                "mean_risk_score": F.col("tenths") / n / F.lit(10.0),
                "total_spend": money(""),
                "impulse_spend": money("impulse_"),
                "top_category": most["category"],
                "night_txn_pct": F.col("nights") / n,
                "weekend_txn_pct": F.col("weekends") / n,
                "eom_spike_count": F.when(F.col("early_rows") > 0, spikes).otherwise(F.lit(0).cast("long")),
                "rapid_repeat_count": F.col("repeats") + 1,  # the first purchase counts
                "impulse_ratio": round_half_even(F.col("impulse_txn_count") / n, 3),
                "risk_tier": risk_tier_from_tenths(F.col("tenths"), n, cfg),
            }
        )
        share = round_half_even(F.col("impulse_spend") / (F.col("total_spend") + F.lit(cfg.ratio_eps)), 3)
        return made.withColumn("impulse_spend_ratio", share).select(*PROFILE_COLUMNS).withColumnRenamed("card_id", "cc_num")
