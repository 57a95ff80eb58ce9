"""The forest learns the rule well on held-out rows; scores and importances are well formed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spendrisk.operators.evaluation import roc_auc_exact
from spendrisk.plans.model_jobs import run_scoring
from tests.conftest import data_root


@pytest.fixture(scope="module")
def run(spark):
    return run_scoring(spark, str(data_root() / "sf0.01"))


def test_held_out_auc(run):
    auc = roc_auc_exact(run.test_predictions, score="probability").first()
    assert auc.auc >= 0.95
    assert auc.n_pos + auc.n_neg == run.test_predictions.count()


def test_scores_cover_every_row_within_range(run, spark):
    from spendrisk.sources.feed import clean_transactions, read_feed

    clean = clean_transactions(read_feed(spark, str(data_root() / "sf0.01" / "card_txns.parquet")))
    s = run.scored
    assert s.count() == clean.count()
    assert s.filter((F.col("impulse_risk_score") < 0) | (F.col("impulse_risk_score") > 100)).count() == 0
    assert s.filter(F.rint(F.col("impulse_risk_score") * 10) != F.col("impulse_risk_score") * 10).count() == 0


def test_profiles_follow_scores(run):
    bad = run.profiles.filter(F.col("max_risk_score") < F.col("mean_risk_score"))
    assert bad.count() == 0
    assert run.profiles.count() == run.scored.select("card_id").distinct().count()


def test_held_out_roc_curve_ends_at_one_and_agrees_with_auc(run, spark):
    from spendrisk.operators.evaluation import roc_curve

    pts = roc_curve(spark, run.test_predictions, score="probability").orderBy("point").collect()
    assert pts[0].point == 0 and (pts[0].fpr, pts[0].tpr) == (0.0, 0.0)
    assert math.isclose(pts[-1].fpr, 1.0) and math.isclose(pts[-1].tpr, 1.0)
    assert [p.point for p in pts] == list(range(len(pts)))
    area = sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2 for a, b in zip(pts, pts[1:]))
    auc = roc_auc_exact(run.test_predictions, score="probability").first().auc
    assert math.isclose(area, auc, rel_tol=1e-9)


def test_held_out_report_supports_follow_the_split(run, spark):
    from spendrisk.operators.evaluation import classification_report
    from pyspark.sql import functions as F

    rep = {r["class"]: r for r in classification_report(run.test_predictions).collect()}
    counts = {r.impulse_label: r["count"] for r in run.test_predictions.groupBy("impulse_label").count().collect()}
    assert rep["Normal"].support == counts[0] and rep["Impulse"].support == counts[1]
    assert rep["accuracy"].support == sum(counts.values()) and rep["accuracy"].precision is None
    quarantined = spark.read.parquet(run.quarantine_path)
    assert quarantined.filter(F.col("reason").isNull()).count() == 0
