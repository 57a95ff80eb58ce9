"""Odd single records, empty tables and reruns leave right results."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from spendrisk.functions import parse_amount, parse_wallclock
from spendrisk.operators import evaluation, reports
from spendrisk.operators.history import card_features
from spendrisk.operators.profiles import card_impulse_profiles
from spendrisk.plans import model_jobs
from spendrisk.plans.dashboard import dashboard_data
from spendrisk.session import checkpoint_dir
from spendrisk.sources.exports import read_score_table
from spendrisk.sources.feed import read_feed
from tests.conftest import data_root

CLEAN = "txn_id long, card_id long, ts timestamp_ntz, amt double, category string, gender string"


def test_a_final_newline_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("2024-01-05 10:00:00\n", "12.50\n")], "t string, a string")
    assert row.select(parse_wallclock(F.col("t")), parse_amount(F.col("a"))).first()[:] == (None, 0.0)


@pytest.mark.parametrize(("amount", "spike"), [(1.504, 1), (1.5, 0), (1.51, 1), (1e19, 1)])
def test_spikes_compare_whole_amounts(spark, amount, spike):
    rows = spark.sql(f"select * from values (1L, 7L, timestamp_ntz'2024-01-05 10:00:00', 1.0D, 'home', 'F'), (2L, 7L, timestamp_ntz'2024-01-26 10:00:00', double({amount}), 'home', 'F') t(txn_id, card_id, ts, amt, category, gender)")
    assert {r.txn_id: r.eom_spike for r in card_features(rows).select("txn_id", "eom_spike").collect()} == {1: 0, 2: spike}


def test_empty_tables(spark):
    scores = spark.createDataFrame([], "impulse_risk_score double, impulse_label int")
    assert evaluation.roc_auc_exact(scores).first()[:] == (0, 0, None)
    assert [r.point for r in evaluation.roc_curve(spark, scores).collect()] == [0]
    assert reports.label_prevalence(scores).first().impulse_txns == 0


def test_watchlist_names_a_missing_tier(spark):
    folder = str(data_root() / "sf0.001")
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    profiles = read("card_risk_profiles").withColumn("risk_tier", F.lit(None).cast("string"))
    row = dashboard_data(spark, read("txn_scores"), profiles, read("short_nudges")).first()
    assert all(card["risk_tier"] is None for card in json.loads(row.watchlist_json))


def test_rescoring_again_replaces_its_rows(spark, scratch_dir):
    folder = str(data_root() / "sf0.001")
    run = model_jobs.run_scoring(spark, folder)
    raw = read_feed(spark, f"{folder}/card_txns.parquet")
    export = f"{scratch_dir}/rescored"
    for _ in range(2):
        new = model_jobs.rescore(spark, raw, model_jobs.default_cutoff(raw), run.bundle, scores_path=export)
    assert read_score_table(spark, export).count() == new.count() > 0


def test_a_cluster_needs_a_shared_folder():
    class Conf:
        get = staticmethod(lambda key, default: default)

    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        conf, sparkContext = Conf, Context

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(Session)


def test_money_sums_leave_no_amount_out(spark):
    rows = spark.sql("select 7L card_id, double(a) amt, timestamp_ntz'2024-01-05 10:00:00' ts, 'home' category, int(l) impulse_label, 0 is_night, 0 is_weekend, 0 eom_spike, 0 rapid_repeat, 50.0D impulse_risk_score, '1990-01-01' dob from values (5, 1), (1e27, 1), (0.1, 0), (0.2, 0) t(a, l)")
    want, flagged = 5 + 1e27 + 0.3, 5 + 1e27
    profile = card_impulse_profiles(rows).first()
    month = reports.card_monthly_impulse_rates(rows).first()
    age = reports.impulse_rates_by_age(rows).first()
    kpis = reports.dashboard_kpis(rows, card_impulse_profiles(rows)).first()
    assert (profile.total_spend, month.spend, age.spend, kpis.total_spend) == (want,) * 4
    assert (profile.impulse_spend, month.impulse_spend, age.impulse_spend, kpis.impulse_spend) == (flagged,) * 4
    assert card_impulse_profiles(rows.where("impulse_label = 0")).first().total_spend == 0.3


def test_roc_area_of_billions_of_rows(spark, monkeypatch):
    counts = spark.sql("select * from values (1.0D, 4000000000L, 0L), (0.0D, 0L, 4000000000L) t(score, pos, neg)")
    monkeypatch.setattr(evaluation, "score_classes", lambda *_: counts)
    assert evaluation.roc_auc_exact(counts).first()[:] == (4_000_000_000, 4_000_000_000, 1.0)


def test_rates_round_exact_ties_to_even(spark):
    row = lambda flagged, n: spark.range(n).select(F.lit("a").alias("category"), F.lit("2024-01-05").cast("timestamp").alias("trans_date_trans_time"), (F.col("id") < flagged).cast("int").alias("impulse_label"))
    for flagged, n, want in ((23, 80, 28.8), (1, 16, 6.2), (3, 2000, 0.2), (1, 2000, 0.0)):
        assert reports.export_category_rates(row(flagged, n)).first().impulse_pct == want
        assert reports.monthly_impulse_trend(row(flagged, n)).first().impulse_pct == want
