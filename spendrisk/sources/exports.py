"""The two result exports: transaction scores and card risk profiles.

Both are read with declared schemas, so a file with a missing or retyped
column fails at once instead of producing silently wrong figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendrisk.sources.text import read_csv_text, write_csv

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("cc_num", T.LongType()),
        T.StructField("trans_date_trans_time", T.TimestampType()),
        T.StructField("amt", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("impulse_risk_score", T.DoubleType()),
        T.StructField("impulse_label", T.IntegerType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("cc_num", T.LongType()),
        T.StructField("mean_risk_score", T.DoubleType()),
        T.StructField("max_risk_score", T.DoubleType()),
        T.StructField("impulse_txn_count", T.LongType()),
        T.StructField("total_txn_count", T.LongType()),
        T.StructField("total_spend", T.DoubleType()),
        T.StructField("impulse_spend", T.DoubleType()),
        T.StructField("top_category", T.StringType()),
        T.StructField("night_txn_pct", T.DoubleType()),
        T.StructField("weekend_txn_pct", T.DoubleType()),
        T.StructField("eom_spike_count", T.LongType()),
        T.StructField("rapid_repeat_count", T.LongType()),
        T.StructField("impulse_ratio", T.DoubleType()),
        T.StructField("impulse_spend_ratio", T.DoubleType()),
        T.StructField("risk_tier", T.StringType()),
    ]
)


def _check(df: DataFrame, schema: T.StructType, what: str) -> DataFrame:
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name!r}")
        elif have[f.name] != f.dataType and not (
            isinstance(f.dataType, T.TimestampType) and isinstance(have[f.name], T.TimestampNTZType)
        ):
            problems.append(f"column {f.name!r} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def read_score_table(spark: SparkSession, path: str) -> DataFrame:
    """Score export from Parquet, checked against its declared schema."""
    return _check(spark.read.parquet(path), SCORE_SCHEMA, "transaction score export")


def read_profile_table(spark: SparkSession, path: str) -> DataFrame:
    """Profile export from Parquet, checked against its declared schema."""
    return _check(spark.read.parquet(path), PROFILE_SCHEMA, "card profile export")


def _from_csv(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Columns are found by their names in the header, in any order."""
    text = read_csv_text(spark, path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"{what}: missing columns {missing}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_score_csv(spark: SparkSession, path: str) -> DataFrame:
    """Score export written as CSV by ``write_scores``; times carry no zone."""
    fields = [T.StructField(f.name, T.TimestampNTZType()) if f.dataType == T.TimestampType() else f for f in SCORE_SCHEMA]
    return _from_csv(spark, path, T.StructType(fields), "transaction score export")


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile export written as CSV by ``write_profiles``."""
    return _from_csv(spark, path, PROFILE_SCHEMA, "card profile export")


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Score export in the format it was written in, ``parquet`` or ``csv``."""
    return read_score_csv(spark, path) if fmt == "csv" else read_score_table(spark, path)


def read_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Profile export in the format it was written in, ``parquet`` or ``csv``."""
    return read_profile_csv(spark, path) if fmt == "csv" else read_profile_table(spark, path)


def write_scores(scored: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write card, time, amount, category, score and label under export names."""
    out = scored.select(
        F.col("card_id").alias("cc_num"),
        F.col("ts").alias("trans_date_trans_time"),
        "amt",
        "category",
        "impulse_risk_score",
        F.col("impulse_label").cast("int"),
    )
    _write(out, path, fmt, mode)


def write_profiles(profile_df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write the profile export columns, card number as cc_num."""
    out = profile_df.withColumnRenamed("card_id", "cc_num").select(*[f.name for f in PROFILE_SCHEMA.fields])
    _write(out, path, fmt, mode)


def _write(out: DataFrame, path: str, fmt: str, mode: str) -> None:
    if fmt == "csv":
        write_csv(out, path, mode)
    else:
        out.write.mode(mode).parquet(path)
