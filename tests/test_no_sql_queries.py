"""Queries without reference SQL, checked against exact or brute-force versions."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from spendrisk.plans import dashboard, export_reports, feed_reports, model_jobs
from spendrisk.sources.feed import read_feed
from tests.conftest import data_root


def _dir(folder="odd"):
    return str(data_root() / folder)


def test_approx_distinct_cards_within_five_percent(spark):
    approx = feed_reports.approx_distinct_cards(spark, _dir()).first().n_cards_approx
    exact = feed_reports.dataset_summary(spark, _dir()).first().n_cards
    assert abs(approx - exact) <= 0.05 * exact


def test_approx_percentiles_rank_tolerance(spark):
    scores = sorted(r[0] for r in spark.read.parquet(f"{_dir()}/txn_scores.parquet").select("impulse_risk_score").collect())
    n = len(scores)
    got = export_reports.approx_score_percentiles(spark, _dir()).orderBy("p").collect()
    assert [r.p for r in got] == [0.25, 0.5, 0.75, 0.9, 0.99]
    assert [r.score for r in got] == sorted(r.score for r in got)
    for r in got:
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, s in enumerate(scores) if s == r.score]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_binned_auc_close_to_exact(spark):
    approx = export_reports.approx_export_roc_auc(spark, _dir()).first().auc_approx
    exact = export_reports.export_roc_auc(spark, _dir()).first().auc
    assert abs(approx - exact) <= 0.005


def test_first_n_records_is_the_smallest_row_indexes(spark):
    raw = read_feed(spark, f"{_dir()}/card_txns.parquet")
    want = sorted(r[0] for r in raw.select("row_index").collect())[:777]
    got = sorted(r[0] for r in feed_reports.first_n_records(raw, 777).select("row_index").collect())
    assert got == want


def test_dashboard_json_matches_its_reports(spark):
    row = dashboard.build_dashboard_data(spark, _dir()).first()
    kpis = export_reports.dashboard_kpis(spark, _dir()).first()
    for name in kpis.asDict():
        a, b = row[name], kpis[name]
        assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))
    monthly = [r.asDict() for r in export_reports.monthly_impulse_trend(spark, _dir()).collect()]
    assert json.loads(row.monthly_json) == monthly
    cats = [r.asDict() for r in export_reports.export_category_rates(spark, _dir()).collect()]
    assert json.loads(row.category_json) == cats
    watch = [r.asDict() for r in export_reports.risk_watchlist(spark, _dir()).collect()]
    assert json.loads(row.watchlist_json) == watch
    assert json.loads(row.tier_json) == [kpis.high_cards, kpis.medium_cards, kpis.low_cards]


def test_merge_profiles_replaces_known_and_adds_new(spark):
    existing = spark.read.parquet(f"{_dir()}/card_risk_profiles.parquet")
    first_two = [r.cc_num for r in existing.orderBy("cc_num").limit(2).collect()]
    batch = (
        existing.filter(F.col("cc_num").isin(first_two))
        .withColumn("mean_risk_score", F.lit(99.0))
        .unionByName(existing.limit(1).withColumn("cc_num", F.lit(1)))
    )
    merged = model_jobs.merge_profiles(existing, batch)
    assert merged.count() == existing.count() + 1
    changes = {r.profile_change: r["count"] for r in merged.groupBy("profile_change").count().collect()}
    assert changes == {"kept": existing.count() - 2, "updated": 2, "added": 1}
    assert merged.filter(F.col("cc_num").isin(first_two)).agg(F.min("mean_risk_score")).first()[0] == 99.0
