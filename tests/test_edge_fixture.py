"""A twelve-row feed that pins every boundary of the rule, the profiles and the metrics.

The rows are made up for this test: two small cards and one long card number,
with ties, exact thresholds, first rows, a missing baseline and bad values.
"""

from __future__ import annotations

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spendrisk.config import DEFAULT_CONFIG
from spendrisk.operators.evaluation import classification_report, roc_auc_exact
from spendrisk.operators import history
from spendrisk.operators.history import card_features
from spendrisk.operators.profiles import card_impulse_profiles
from spendrisk.operators.reports import dashboard_kpis, monthly_impulse_trend
from spendrisk.operators.rule import with_label
from spendrisk.sources.feed import clean_feed

# row_index, purchase time, card, category, amount text, gender, supplied risk score
ROWS = [
    (1, "2024-01-05 10:00:00", 1, "grocery_pos", "20", "F", 5.0),
    (2, "2024-01-05 15:59:59", 1, "home", "30", "F", 5.0),
    (3, "2024-01-05 16:00:00", 1, "travel", "10", "F", 5.0),
    (4, "2024-01-05 16:05:00", 1, "shopping_net", "20", "F", 20.0),
    (5, "2024-01-06 02:00:00", 1, "misc_pos", "20", "F", 20.0),
    (6, "2024-01-24 01:00:00", 1, "misc_net", "20", "F", 10.0),
    (7, "2024-01-25 21:00:00", 1, "entertainment", "30", "F", 60.0),
    (8, "2024-01-25 21:00:00", 1, "entertainment", "200", "F", 90.0),
    (9, "2024-01-25 21:04:59", 1, "food_dining", "300", "F", 100.0),
    (10, "2024-01-27 12:00:00", 2, "shopping_pos", "500", "M", 60.0),
    (11, "2024-02-01 09:00:00", 4000000000000000003, "", "abc", "", 34.9),
    (12, "2024-02-02 09:00:00", 4000000000000000003, "home", "NaN", "", 35.0),
]

SCHEMA = (
    "row_index bigint, trans_date_trans_time string, cc_num bigint, category string, "
    "amt string, gender string, risk double"
)

# txn: mean_7, mean_30, std_30, z, velocity, gap, rapid, spike, score, label
EXPECTED = {
    1: (20, 20, 0, 0, 1, 0, 1, 0, 1, 0),
    2: (25, 25, 7.0711, 0.7071, 2, 21599, 0, 0, 0, 0),
    3: (20, 20, 10, -1, 2, 1, 1, 0, 1, 0),
    4: (20, 20, 8.165, 0, 3, 300, 0, 0, 2, 0),
    5: (20, 20, 7.0711, 0, 1, 35700, 0, 0, 2, 0),
    6: (20, 20, 6.3246, 0, 1, 1551600, 0, 0, 1, 0),
    7: (21.4286, 21.4286, 6.9007, 1.2421, 1, 158400, 0, 0, 2, 0),
    8: (47.1429, 43.75, 63.457, 2.4623, 2, 0, 1, 1, 5, 1),
    9: (85.7143, 72.2222, 104.0166, 2.1898, 3, 299, 1, 1, 6, 1),
    10: (500, 500, 0, 0, 1, 0, 1, 0, 3, 1),
    11: (0, 0, 0, 0, 1, 0, 1, 0, 1, 0),
    12: (0, 0, 0, 0, 1, 86400, 0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def labelled(raw):
    clean = clean_feed(raw, keep=("risk",)).clean
    return with_label(card_features(clean))


def test_cleaning_keeps_bad_values_as_rules_say(raw):
    clean = {r.txn_id: r for r in clean_feed(raw).clean.collect()}
    assert len(clean) == 12
    assert clean[11].amt == 0.0 and clean[11].category == "nan" and clean[11].gender == "nan"
    assert clean[12].amt == 0.0 and clean[11].card_id == 4000000000000000003


def test_features_and_labels(labelled):
    got = {r.txn_id: r for r in labelled.collect()}
    for txn, exp in EXPECTED.items():
        r = got[txn]
        values = (
            r.rolling_mean_7,
            r.rolling_mean_30,
            r.rolling_std_30,
            r.amt_zscore,
            r.txn_velocity_6h,
            r.time_since_last_txn,
            r.rapid_repeat,
            r.eom_spike,
            r.impulse_raw_score,
            r.impulse_label,
        )
        for name, v, e in zip(("m7", "m30", "s30", "z", "vel", "gap", "rapid", "spike", "score", "label"), values, exp):
            assert math.isclose(float(v), float(e), abs_tol=1e-4), (txn, name, v, e)


def test_baseline_missing_for_one_row_card(labelled):
    row = labelled.filter(F.col("txn_id") == 10).first()
    assert row.eom_baseline is None and row.eom_spike == 0


def scored(labelled):
    return labelled.withColumn("impulse_risk_score", F.col("risk"))


def test_profiles_and_tiers(labelled):
    prof = {r.card_id: r for r in card_impulse_profiles(scored(labelled)).collect()}
    one, two, three = prof[1], prof[2], prof[4000000000000000003]
    assert (one.mean_risk_score, one.max_risk_score, one.risk_tier) == (35.0, 100.0, "MEDIUM")
    assert (one.impulse_txn_count, one.total_txn_count, one.total_spend, one.impulse_spend) == (2, 9, 650.0, 500.0)
    assert (one.top_category, one.eom_spike_count, one.rapid_repeat_count) == ("entertainment", 2, 4)
    assert (one.impulse_ratio, one.impulse_spend_ratio) == (0.222, 0.769)
    assert (two.mean_risk_score, two.risk_tier, two.impulse_ratio, two.impulse_spend_ratio) == (60.0, "HIGH", 1.0, 1.0)
    assert math.isclose(three.mean_risk_score, 34.95) and three.risk_tier == "LOW"
    assert three.top_category == "home" and three.total_spend == 0.0


def test_metrics(labelled):
    preds = scored(labelled).withColumn("prediction", (F.col("risk") > 50).cast("int"))
    rep = {r["class"]: r for r in classification_report(preds).collect()}
    assert rep["Impulse"].support == 3 and rep["Normal"].support == 9
    assert math.isclose(rep["Impulse"].precision, 0.75) and rep["Impulse"].recall == 1.0
    assert math.isclose(rep["Impulse"].f1, 0.857142857, rel_tol=1e-6)
    auc = roc_auc_exact(preds, score="risk").first().auc
    assert math.isclose(auc, 26.5 / 27)


def test_split_cards_give_the_same_features(spark, labelled, raw):
    """A card cut into chunks yields the same features as an unsplit card."""


    many = spark.createDataFrame(
        [
            (i, f"2024-03-{1 + i // 40:02d} {(i * 7) % 24:02d}:{(i * 13) % 60:02d}:{(i * 17) % 60:02d}", 7,
             "shopping_net" if i % 3 else "home", f"{(i * 37) % 500}.{i % 100:02d}", "M", 0.0)
            for i in range(400)
        ],
        SCHEMA,
    ).unionByName(raw)
    clean = clean_feed(many).clean
    plain = with_label(card_features(clean)).orderBy("txn_id").collect()
    cfg = replace(DEFAULT_CONFIG, hot_card_rows=40)
    split = with_label(card_features(clean, cfg), cfg).orderBy("txn_id").collect()
    assert len(plain) == len(split) == 412
    for a, b in zip(plain, split):
        for name in ("seq_no", "txn_velocity_6h", "time_since_last_txn", "impulse_raw_score", "impulse_label"):
            assert a[name] == b[name], (a.txn_id, name)
        for name in ("rolling_mean_30", "rolling_std_30", "rolling_std_7", "impulse_cat_ratio_last10"):
            assert math.isclose(a[name], b[name], rel_tol=1e-9, abs_tol=1e-9), (a.txn_id, name)


def test_quarantine_reasons(spark):
    """Made-up unusable records: each gets one reason, and a missing card wins."""
    bad = spark.createDataFrame(
        [
            (101, "2024-01-05 10:00:00", None, "home", "1", "F", 0.0),
            (102, None, 5, "home", "1", "F", 0.0),
            (103, "2023-02-30 10:00:00", 5, "home", "1", "F", 0.0),
            (104, "05/01/2024 10:00", 5, "home", "1", "F", 0.0),
            (105, None, None, "home", "1", "F", 0.0),
            (106, "2024-01-05 10:00:00", 5, "home", "1", "F", 0.0),
        ],
        SCHEMA,
    )
    split = clean_feed(bad)
    reasons = {r.row_index: r.reason for r in split.quarantine.collect()}
    assert reasons == {
        101: "missing_card",
        102: "missing_time",
        103: "unreadable_time",
        104: "unreadable_time",
        105: "missing_card",
    }
    assert [r.txn_id for r in split.clean.collect()] == [106]


@pytest.mark.parametrize("seconds", [1, 50])
def test_a_card_that_is_busy_for_one_minute_is_split(spark, seconds):
    rows = spark.range(400).select(
        (F.col("id") * 37 % 400).alias("txn_id"), F.lit(7).cast("long").alias("card_id"),
        F.expr(f"timestamp_ntz'2024-01-26 10:00:00' + make_dt_interval(0, 0, 0, floor(id * {seconds} / 400))").alias("ts"),
        (F.col("id") % 23).cast("double").alias("amt"), F.element_at(F.array(F.lit("home"), F.lit("misc_net")), (F.col("id") % 2 + 1).cast("int")).alias("category"), F.lit("F").alias("gender"),
    )
    cfg = replace(DEFAULT_CONFIG, hot_card_rows=40)
    keyed = history.with_time_keys(rows).withColumn("is_impulse_cat", history.impulse_flag(F.col("category")))
    placed = history._units(keyed, rows.select("card_id").distinct(), cfg)
    assert placed.groupBy("_unit").count().agg(F.max("count")).first()[0] <= 40
    columns = ["txn_id", "seq_no", "txn_velocity_6h", "time_since_last_txn", "impulse_cat_ratio_last10", "rolling_mean_7", "rolling_mean_30", "rolling_std_30"]
    rounded = lambda df: sorted(tuple(round(float(v), 9) for v in r) for r in df.select(columns).collect())
    assert rounded(history.card_features(rows, cfg)) == rounded(history.card_features(rows))
