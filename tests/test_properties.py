"""Laws the results obey whatever the input order, partitioning or data."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendrisk.operators.history import card_features
from spendrisk.operators.profiles import card_behaviour_profiles
from spendrisk.operators.rule import with_label
from spendrisk.plans.model_jobs import split_flags
from spendrisk.sources.feed import clean_feed, read_feed
from tests.conftest import data_root


def _raw(spark, folder="sf0.001"):
    return read_feed(spark, str(data_root() / folder / "card_txns.parquet"))


def test_labels_ignore_input_order_and_partitioning(spark):
    raw = _raw(spark)
    base = with_label(card_features(clean_feed(raw).clean)).select("txn_id", "impulse_raw_score", "impulse_label")
    shuffled = raw.repartition(7, F.rand(seed=3)).orderBy(F.rand(seed=5))
    other = with_label(card_features(clean_feed(shuffled).clean)).select("txn_id", "impulse_raw_score", "impulse_label")
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


def test_history_positions_and_velocity(spark):
    feats = card_features(clean_feed(_raw(spark, "odd")).clean)
    assert feats.filter(F.col("txn_velocity_6h") < 1).count() == 0
    per_card = feats.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("seq_no").alias("lo"),
        F.max("seq_no").alias("hi"),
        F.count_distinct("seq_no").alias("d"),
        F.max("n_in_card").alias("n_in"),
    )
    bad = per_card.filter((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n")) | (F.col("n_in") != F.col("n")))
    assert bad.count() == 0


def test_profiles_add_up(spark):
    lab = with_label(card_features(clean_feed(_raw(spark, "odd")).clean))
    prof = card_behaviour_profiles(lab)
    totals = prof.agg(F.sum("total_txn_count").alias("n"), F.sum("impulse_txn_count").alias("k")).first()
    assert totals.n == lab.count()
    assert totals.k == lab.filter(F.col("impulse_label") == 1).count()


def test_split_is_disjoint_complete_and_stratified(spark):
    lab = with_label(card_features(clean_feed(_raw(spark, "odd")).clean)).select("txn_id", "impulse_label")
    flagged = split_flags(lab)
    assert flagged.count() == lab.count()
    assert flagged.select("txn_id").distinct().count() == lab.count()
    for row in flagged.groupBy("impulse_label").agg(F.count(F.lit(1)).alias("m"), F.sum("is_test").alias("t")).collect():
        assert row.t == round(0.2 * row.m)
