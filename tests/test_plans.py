"""The physical plans keep the work on the JVM and shuffle the rows once."""

from __future__ import annotations

import re

from spendrisk.operators.history import card_features
from spendrisk.operators.rule import with_label
from spendrisk.sources.feed import clean_transactions, read_feed
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_runs_without_python_and_one_row_exchange(spark):
    raw = read_feed(spark, str(data_root() / "sf0.001" / "card_txns.parquet"))
    plan = _plan(with_label(card_features(clean_transactions(raw))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Without hot cards the chunk is the constant 0, so the rows are exchanged
    # once, on the card; the card statistics come from a small written table.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 1 and exchanges[0].startswith("card_id#")


def test_feed_scan_prunes_columns(spark):
    raw = read_feed(spark, str(data_root() / "sf0.001" / "card_txns.parquet"))
    plan = _plan(clean_transactions(raw))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = {c.split("#")[0] for c in scanned.split(",")}
    assert names == {"row_index", "trans_date_trans_time", "cc_num", "category", "amt", "gender"}
