"""CSV feed reading and export round trips."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from spendrisk.sources.exports import (
    read_profile_csv,
    read_profile_table,
    read_score_csv,
    read_score_table,
    write_profiles,
    write_scores,
)
from spendrisk.sources.feed import FeedSchemaError, check_feed_schema, clean_transactions, read_feed, read_feed_csv
from tests.conftest import data_root
from tests.frames import assert_same


def test_csv_feed_cleans_like_parquet(spark, scratch_dir):
    raw = read_feed(spark, str(data_root() / "odd" / "card_txns.parquet"))
    path = f"{scratch_dir}/feed-{uuid.uuid4().hex}"
    cols = [c for c in raw.columns if c != "row_index"]
    (
        raw.select(F.col("row_index").alias("_c0"), *cols)
        .write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    from_csv = clean_transactions(read_feed_csv(spark, path))
    from_parquet = clean_transactions(raw)
    assert_same(from_csv.toPandas(), from_parquet.toPandas())


def test_score_and_profile_exports_round_trip(spark, scratch_dir):
    scores = read_score_table(spark, str(data_root() / "odd" / "txn_scores.parquet"))
    profiles = read_profile_table(spark, str(data_root() / "odd" / "card_risk_profiles.parquet"))
    scored = scores.withColumnRenamed("cc_num", "card_id").withColumnRenamed("trans_date_trans_time", "ts")
    base = f"{scratch_dir}/exports-{uuid.uuid4().hex}"
    write_scores(scored, f"{base}/scores", fmt="csv")
    write_profiles(profiles.withColumnRenamed("cc_num", "card_id"), f"{base}/profiles", fmt="csv")
    assert_same(read_score_csv(spark, f"{base}/scores").toPandas(), scores.toPandas())
    back = read_profile_csv(spark, f"{base}/profiles").toPandas()
    want = profiles.toPandas()
    assert_same(back, want)


def test_feed_schema_is_checked(spark):
    bad = spark.createDataFrame([(1, "x")], "row_index bigint, amt string")
    with pytest.raises(FeedSchemaError):
        check_feed_schema(bad)
