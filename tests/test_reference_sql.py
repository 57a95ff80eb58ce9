"""Every query with reference SQL returns what the SQL returns, on clean and dirty data."""

from __future__ import annotations

import pytest

from spendrisk.plans import export_reports, feed_reports, model_jobs
from spendrisk.plans.reference import reference_names, reference_sql
from tests.conftest import data_root
from tests.frames import assert_same, duck

# Queries whose row order is part of the result.
ORDERED = {"score_calibration", "quarantine_summary", "monthly_impulse_trend", "export_category_rates", "top_risk_cards", "risk_watchlist", "sample_nudge_card", "tier_counts", "risk_score_histogram"}


def query(name: str):
    for module in (feed_reports, export_reports, model_jobs):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, name, folder):
    data_dir = str(data_root() / folder)
    got = query(name)(spark, data_dir)
    expected = duck(data_dir, reference_sql(name))
    assert_same(got, expected, ordered=name in ORDERED)
