"""Loading tables, the shared labelled feed and the job work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendrisk.config import Config, DEFAULT_CONFIG
from spendrisk.operators.history import card_features
from spendrisk.operators.rule import with_label
from spendrisk.session import checkpoint_dir
from spendrisk.sources.feed import CleanFeed, clean_feed, read_feed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table of the data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw transaction feed of the data folder, schema-checked."""
    return read_feed(spark, f"{data_dir.rstrip('/')}/card_txns.parquet")


def cleaned(spark: SparkSession, data_dir: str) -> CleanFeed:
    """The cleaned feed and its quarantine."""
    return clean_feed(feed(spark, data_dir))


def features(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned rows with every history feature."""
    return card_features(cleaned(spark, data_dir).clean, cfg)


def labelled(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Cleaned rows with every feature, the rule score and the label."""
    return with_label(features(spark, data_dir, cfg), cfg)


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh work folder and read it back.

    Cuts the lineage before a frame is read several times, and survives the
    loss of executors because the copy lives in the shared work folder.
    """
    path = work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; when it is
    unset, as in local runs, a private temporary folder is made and set
    (see ``spendrisk.session.checkpoint_dir``).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/spendrisk/{job}-{uuid.uuid4().hex[:12]}"
