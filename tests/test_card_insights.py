"""Forecasts, reconciled exports, damaged CSV records and scores added by several runs."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_CONFIG
from spendrisk.operators.evaluation import roc_auc_exact
from spendrisk.operators.profiles import profile_differences
from spendrisk.plans import feed_reports, model_jobs
from spendrisk.sources.exports import read_score_table
from spendrisk.sources.feed import clean_feed, clean_transactions, read_feed, read_feed_csv
from tests.conftest import data_root


def test_forecast_uses_only_what_was_known(spark, scratch_dir):
    folder = str(data_root() / "odd")
    full = feed_reports.forecast_impulse_days(spark, folder).cache()
    area = roc_auc_exact(full, "probability", "had_impulse").first()
    assert area.n_pos > 0 and area.auc >= 0.75
    known = f"{scratch_dir}/known-{uuid.uuid4().hex}"
    raw = spark.read.parquet(f"{folder}/card_txns.parquet")
    raw.where("posted_at < timestamp'2024-06-01'").orderBy(F.desc("row_index")).write.parquet(f"{known}/card_txns.parquet")
    again = feed_reports.forecast_impulse_days(spark, known).withColumnRenamed("probability", "again")
    both = full.join(again, ["card_id", "day"], "full")
    assert both.count() == full.count() == again.count()
    assert both.where("probability is null or again is null or abs(probability - again) > 1e-6").isEmpty()


def test_differences_between_exports(spark):
    stored = spark.read.parquet(str(data_root() / "odd" / "card_risk_profiles.parquet"))
    assert profile_differences(stored, stored).isEmpty()
    first, second = [r.cc_num for r in stored.where("risk_tier is not null").orderBy("cc_num").limit(2).collect()]
    changed = stored.where(F.col("cc_num") != second).withColumns(
        {
            "total_spend": F.when(F.col("cc_num") == first, F.col("total_spend") * 1.01).otherwise(F.col("total_spend") * (1 + 1e-8)),
            "risk_tier": F.when(F.col("cc_num") == first, F.lower("risk_tier")).otherwise(F.col("risk_tier")),
        }
    )
    found = {(r.cc_num, r.figure): r for r in profile_differences(stored, changed).collect()}
    assert {f for c, f in found if c == first} == {"total_spend", "risk_tier"}
    assert len([c for c, _ in found if c == second]) == 14 and {c for c, _ in found} == {first, second}
    assert found[second, "risk_tier"].recomputed_text is None and found[first, "total_spend"].stored_text is None


def test_broken_csv_lines_are_set_aside(spark, scratch_dir):
    # The records are made up for this test.
    header = ",trans_date_trans_time,cc_num,merchant,category,amt,gender"
    good = ['0,2024-01-05 10:00:00,7,"Shop, ""the""\nbest",home,1.5,F', "5,2024-01-05 10:00:01,,Shop,home,2,M", "8,2024-01-05 10:00:02,7,Shop,home,3,M"]
    broken = ["1,2024-01-05 10:00:00,7,Shop,home", "2,2024-01-05 10:00:00,7,Shop,home,9,F,x", "x3,2024-01-05 10:00:00,7,Shop,home,9,F", header]
    path = f"{scratch_dir}/broken-{uuid.uuid4().hex}"
    text = "\n".join([header, good[0], broken[0], broken[1], good[1], broken[2], broken[3], good[2]])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    split = clean_feed(read_feed_csv(spark, path))
    assert sorted((r.txn_id, r.amt) for r in split.clean.collect()) == [(0, 1.5), (8, 3.0)]
    aside = sorted((r.reason, r.record) for r in split.quarantine.collect())
    assert aside[0] == ("missing_card", None) and [reason for reason, _ in aside[1:]] == ["repeated_header", "unreadable_position", "wrong_field_count", "wrong_field_count"]
    assert [record for _, record in aside[3:]] == broken[:2] and aside[2][1] == broken[2]


def test_overlapping_runs_add_each_transaction_once(spark, scratch_dir):
    start = datetime(2024, 1, 1)
    rows = spark.createDataFrame(
        [(k, 7, start, 1.0 + k, "home", 5.0, 0, start + timedelta(hours=k // 2)) for k in range(400)],
        "txn_id long, card_id long, ts timestamp_ntz, amt double, category string, impulse_risk_score double, impulse_label int, posted_at timestamp",
    )
    export = f"{scratch_dir}/export-{uuid.uuid4().hex}"
    for low, high, held in ((100, 200, 100), (300, 320, 120), (150, 310, 220), (0, 400, 400), (0, 400, 400)):
        model_jobs.append_scores(spark, rows.where(F.col("txn_id").between(low, high - 1)), export)
        assert read_score_table(spark, export).count() == held
    assert read_score_table(spark, export).select("amt").distinct().count() == 400


def test_running_a_month_again_leaves_every_score_once(spark, scratch_dir):
    raw = read_feed(spark, str(data_root() / "sf0.001" / "card_txns.parquet"))
    cfg, out = replace(DEFAULT_CONFIG, num_trees=5, max_depth=4), f"{scratch_dir}/monthly-{uuid.uuid4().hex}"
    scores = model_jobs.retrain_and_score(spark, raw, out, "2024-06", cfg)
    clean = clean_transactions(raw, keep=("posted_at",))
    model_jobs.retrain_and_score_month(spark, clean, "2024-06", out, cfg)
    want = {(r.txn_id, r.month) for r in clean.where("posted_at >= timestamp'2024-06-01'").select("txn_id", F.date_format("posted_at", "yyyy-MM").alias("month")).collect()}
    found = [(r.txn_id, r.run_month) for r in spark.read.schema(scores.schema).parquet(f"{out}/scores").collect()]
    assert len(found) == len(want) > 0 and set(found) == want
