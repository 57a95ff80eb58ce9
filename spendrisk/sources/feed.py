"""The raw card-transaction feed: schema check, typing, cleaning, quarantine.

The feed arrives with every field as delivered text. Cleaning keeps six
fields under canonical names:

    txn_id bigint, card_id bigint, ts timestamp_ntz, amt double,
    category string, gender string

A record without a card or without a readable purchase time cannot be placed
in a card history, so it is set aside in a quarantine frame together with the
reason. Nothing is deduplicated: redelivered records are separate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendrisk.functions import clean_text, parse_amount, parse_wallclock
from spendrisk.sources.text import read_csv_text

# Columns of the feed that the jobs read, with the types they must have.
FEED_SCHEMA = {
    "row_index": T.LongType(),
    "trans_date_trans_time": T.StringType(),
    "cc_num": T.LongType(),
    "category": T.StringType(),
    "amt": T.StringType(),
    "gender": T.StringType(),
}

# Optional feed columns, used by the validation report and the streaming jobs.
FEED_OPTIONAL = {
    "trans_num": T.StringType(),
    "posted_at": T.TimestampType(),
}

CLEAN_COLUMNS = ("txn_id", "card_id", "ts", "amt", "category", "gender")

QUARANTINE_REASONS = ("missing_card", "missing_time", "unreadable_time")
DAMAGE_REASONS = ("wrong_field_count", "repeated_header", "unreadable_position")  # of CSV records only


class FeedSchemaError(ValueError):
    """The feed lacks a required column or has one of the wrong type."""


def check_feed_schema(raw: DataFrame, required: dict | None = None) -> None:
    """Raise FeedSchemaError listing every missing or mistyped column."""
    required = FEED_SCHEMA if required is None else required
    fields = {f.name: f.dataType for f in raw.schema.fields}
    problems = []
    for name, dtype in required.items():
        if name not in fields:
            problems.append(f"missing column {name!r}")
        elif fields[name] != dtype:
            problems.append(f"column {name!r} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    for name, dtype in FEED_OPTIONAL.items():
        if name in fields and fields[name] != dtype and not (
            isinstance(dtype, T.TimestampType) and isinstance(fields[name], T.TimestampNTZType)
        ):
            problems.append(f"column {name!r} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise FeedSchemaError("card transaction feed: " + "; ".join(problems))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed from Parquet and check its schema."""
    raw = spark.read.parquet(path)
    check_feed_schema(raw)
    return raw


def read_feed_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read the feed from CSV files with a header, every field as text.

    CSV binds columns by position even with a header, so everything is read
    as strings and then selected by name. The unnamed first column is the
    record's position in the feed. ``multi_line`` is explained at ``read_csv_text``.

    Broken lines don't end the run. A record with more or fewer fields than the header
    or without a whole number as its position, and a header repeated among the records,
    carry a ``damage`` and their text in ``record``; ``clean_feed`` sets them aside.
    """
    text = read_csv_text(spark, path, multi_line, broken="_broken")
    first = text.columns[0]
    out = text.withColumnRenamed(first, "row_index") if first in ("", "_c0") else text
    names = [c for c in out.columns if c != "_broken"]
    position = F.when(F.col("row_index").rlike(r"^-?[0-9]+\z"), F.col("row_index").try_cast("long"))
    repeated = F.lit(True)
    for place, (name, header) in enumerate(zip(names, text.columns)):
        # Spark numbers columns without a name, whose header is empty.
        repeated &= F.col(f"`{name}`").eqNullSafe(F.lit(None if header == f"_c{place}" else header))
    damage = (
        F.when(F.col("_broken").isNotNull(), F.lit("wrong_field_count"))
        .when(repeated, F.lit("repeated_header"))
        .when(position.isNull(), F.lit("unreadable_position"))
    )
    original = F.coalesce("_broken", F.to_csv(F.struct(*[F.col(f"`{n}`") for n in names]), {"escape": '"'}))
    typed = out.select(
        position.alias("row_index"),
        F.col("trans_date_trans_time"),
        F.col("cc_num").try_cast("long").alias("cc_num"),
        F.col("category"),
        F.col("amt"),
        F.col("gender"),
        *[F.col(c) for c in ("trans_num",) if c in out.columns],
        damage.alias("damage"),
        F.when(damage.isNotNull(), original).alias("record"),
    )
    check_feed_schema(typed)
    return typed


@dataclass(frozen=True)
class CleanFeed:
    clean: DataFrame
    quarantine: DataFrame


def with_reason(raw: DataFrame) -> DataFrame:
    """Add the parsed time ``_ts`` and ``_reason``, null for usable records."""
    ts = parse_wallclock(F.col("trans_date_trans_time"))
    damage = F.col("damage") if "damage" in raw.columns else F.lit(None).cast("string")
    reason = (
        F.when(damage.isNotNull(), damage)
        .when(F.col("cc_num").isNull(), F.lit("missing_card"))
        .when(F.col("trans_date_trans_time").isNull(), F.lit("missing_time"))
        .when(ts.isNull(), F.lit("unreadable_time"))
    )
    return raw.withColumn("_ts", ts).withColumn("_reason", reason)


def clean_columns(keep: tuple[str, ...] = ()) -> list:
    """Projection from the reasoned feed onto the canonical columns."""
    return [
        F.col("row_index").alias("txn_id"),
        F.col("cc_num").alias("card_id"),
        F.col("_ts").alias("ts"),
        parse_amount(F.col("amt")).alias("amt"),
        clean_text(F.col("category")).alias("category"),
        clean_text(F.col("gender")).alias("gender"),
        *[F.col(c) for c in keep],
    ]


def clean_feed(raw: DataFrame, keep: tuple[str, ...] = ()) -> CleanFeed:
    """Split the feed into cleaned rows and quarantined records.

    ``keep`` names extra feed columns to carry through, such as posted_at. The
    quarantine keeps the original text of damaged CSV records in ``record``.
    """
    reasoned = with_reason(raw)
    clean = reasoned.filter(F.col("_reason").isNull()).select(*clean_columns(keep))
    quarantine = reasoned.filter(F.col("_reason").isNotNull()).select(
        F.col("row_index"),
        F.col("_reason").alias("reason"),
        F.col("cc_num"),
        F.col("trans_date_trans_time"),
        *[F.col(c) for c in ("record",) if c in raw.columns],
    )
    return CleanFeed(clean, quarantine)


def clean_transactions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows only; see clean_feed."""
    return clean_feed(raw, keep).clean
