"""History features on random small feeds against a direct computation of
their definitions. The feeds are made up for the test: a few cards, clustered
times with same-second ties and exact 300 s and 21,600 s gaps."""

from __future__ import annotations

import math
import statistics
from dataclasses import replace
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendrisk.config import DEFAULT_CONFIG
from spendrisk.operators.history import card_features
from spendrisk.sources.feed import clean_feed

START = datetime(2024, 1, 20, 20, 0, 0)
STEPS = [0, 0, 1, 299, 300, 21599, 21600, 3600, 86400 * 3]

rows_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.sampled_from(STEPS), st.integers(0, 500), st.booleans()),
    min_size=1,
    max_size=60,
)


def epoch(t: datetime) -> int:
    """Whole seconds since 1970 of a wall-clock time, with no zone."""
    return int((t - datetime(1970, 1, 1)).total_seconds())


def brute(rows):
    """Per txn: (velocity, gap, rolling_mean_30, rolling_std_7, seq, spike)."""
    by_card = {}
    for txn, card, ts, amt, cat in rows:
        by_card.setdefault(card, []).append((ts, txn, amt, cat))
    out = {}
    for card, hist in by_card.items():
        hist.sort()
        early = [a for t, _, a, _ in hist if t.day < 25]
        base = sum(early) / len(early) if early else None
        for i, (ts, txn, amt, cat) in enumerate(hist):
            secs = epoch
            vel = sum(1 for t, _, _, _ in hist[: i + 1] if secs(t) > secs(ts) - 21600)
            gap = secs(ts) - secs(hist[i - 1][0]) if i else 0
            last30 = [a for _, _, a, _ in hist[max(0, i - 29) : i + 1]]
            last7 = [a for _, _, a, _ in hist[max(0, i - 6) : i + 1]]
            std7 = statistics.stdev(last7) if len(last7) > 1 else 0.0
            spike = int(ts.day >= 25 and base is not None and amt * 2 > 3 * base)
            out[txn] = (vel, gap, sum(last30) / len(last30), std7, i + 1, spike)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.sampled_from([DEFAULT_CONFIG.hot_card_rows, 30]))
def test_history_features_match_definitions(spark, spec, threshold):
    rows, clock = [], {}
    for i, (card, step, cents, impulse) in enumerate(spec):
        clock[card] = clock.get(card, START) + timedelta(seconds=step)
        rows.append((i + 1, clock[card], card, cents, impulse))
    raw = spark.createDataFrame(
        [(t, ts.strftime("%Y-%m-%d %H:%M:%S"), c, "misc_net" if imp else "home", f"{a / 10:.2f}", "F") for t, ts, c, a, imp in rows],
        "row_index bigint, trans_date_trans_time string, cc_num bigint, category string, amt string, gender string",
    )
    cfg = replace(DEFAULT_CONFIG, hot_card_rows=threshold)
    got = {r.txn_id: r for r in card_features(clean_feed(raw).clean, cfg).collect()}
    want = brute([(t, c, ts, a / 10, imp) for t, ts, c, a, imp in rows])
    assert set(got) == set(want)
    for txn, (vel, gap, m30, s7, seq, spike) in want.items():
        r = got[txn]
        assert (r.txn_velocity_6h, r.time_since_last_txn, r.seq_no, r.eom_spike) == (vel, gap, seq, spike), txn
        assert math.isclose(r.rolling_mean_30, m30, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.rolling_std_7, s7, rel_tol=1e-9, abs_tol=1e-9)
