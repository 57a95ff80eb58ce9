"""Buying sprees: stretches of a card's history in which purchases crowd together.

A purchase with three or more in the six hours up to it forms a group with them, and
groups that share a purchase are one spree. The groups of later purchases never begin
earlier, so a purchase belongs to a spree exactly when the next group to end, at it or
later, begins at it or earlier; where that group begins, the spree begins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.functions import sum_money
from spendrisk.session import stash


def _running(rows: DataFrame, name: str, value: Column, extreme: Callable[[Column], Column], onward: bool) -> DataFrame:
    """Add the least or greatest ``value`` of a card's rows up to each one, or from it onward.

    Works inside blocks of a card's rows; what other blocks add comes from one row per block.
    """
    rows = stash(rows.withColumn("_value", value), name)
    order = F.desc if onward else F.asc
    inside = Window.partitionBy("card_id", "block").orderBy(order("seq_no"))
    within = extreme("_value").over(inside)
    if rows.where("block > 0").isEmpty():
        return rows.withColumn(name, within).drop("_value")
    earlier = Window.partitionBy("card_id").orderBy(order("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("card_id", "block").agg(extreme("_value").alias("_value"))
    blocks = blocks.select("card_id", "block", extreme("_value").over(earlier).alias("_others"))
    both = F.array_min if extreme is F.min else F.array_max
    return rows.withColumn("_within", within).join(blocks, ["card_id", "block"]).withColumn(name, both(F.array("_within", "_others"))).drop("_value", "_within", "_others")


def buying_sprees(labelled: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per spree: first_txn_id, card_id, start_ts, end_ts, n_txns, spend and impulse_count.

    ``labelled`` has the history features and the rule label of every row.
    """
    block = F.floor((F.col("seq_no") - 1) / cfg.hot_card_rows)
    rows = labelled.select("txn_id", "card_id", "ts", "amt", "impulse_label", "seq_no", "txn_velocity_6h", block.alias("block"))
    group_start = F.when(F.col("txn_velocity_6h") >= cfg.velocity_min, F.col("seq_no") - F.col("txn_velocity_6h") + 1)
    rows = _running(rows, "group_start", group_start, F.min, onward=True).where("group_start <= seq_no")
    rows = _running(rows, "spree_start", F.when(F.col("group_start") == F.col("seq_no"), F.col("seq_no")), F.max, onward=False)
    return rows.groupBy("card_id", "spree_start").agg(
        F.min_by("txn_id", "seq_no").alias("first_txn_id"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("n_txns"),
        sum_money(F.col("amt")).alias("spend"),
        F.sum("impulse_label").cast("long").alias("impulse_count"),
    ).select("first_txn_id", "card_id", "start_ts", "end_ts", "n_txns", "spend", "impulse_count")
