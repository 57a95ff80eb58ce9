"""Scalar column expressions: parsing, calendar arithmetic, rounding, masking.

Everything here compiles to JVM expressions inside whole-stage codegen; none
of it evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendrisk.config import MISSING_TEXT_TOKENS

# Purchase time as the feed writes it when well formed.
WALLCLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A plain decimal amount: optional minus, digits, optional point and digits.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_wallclock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into a zone-free timestamp; NULL when invalid.

    The regex enforces the exact layout and the cast rejects impossible
    calendar values such as 30 February or hour 25.
    """
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def parse_amount(text: Column) -> Column:
    """The number a plain decimal text states, else 0 (junk, empty, NaN, null)."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double")).otherwise(
        F.lit(0.0)
    )


def clean_text(text: Column) -> Column:
    """Keep the text as delivered, but map null and missing-value tokens to 'nan'."""
    return F.when(text.isNull() | text.isin(*MISSING_TEXT_TOKENS), F.lit("nan")).otherwise(text)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-free timestamp.

    Built from calendar parts so that no session time zone is involved.
    """
    days = F.date_diff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return (
        days * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.floor(F.second(ts)).cast("long")
    )


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even, unscale: the rounding pandas and NumPy use."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def to_cents(amount: Column) -> Column:
    """Amount as a whole number of cents, for exact sums and comparisons.

    Null for amounts of more than 26 digits; ``sum_money`` counts those too.
    """
    return F.round(amount * F.lit(100.0)).try_cast("decimal(28,0)")


def sum_money(amount: Column) -> Column:
    """Aggregate: the sum of all amounts, exact to the cent, or 0 without any.

    Amounts too large for whole cents are added as they are, so that none is left out.
    """
    cents = to_cents(amount)
    return F.coalesce(F.sum(cents), F.lit(0)) / F.lit(100.0) + F.coalesce(F.sum(F.when(cents.isNull(), amount)), F.lit(0.0))


def percent(part: Column, whole: Column) -> Column:
    """Percentage of two counts, rounded half to even at one decimal; one division keeps ties exact."""
    return F.rint(part * F.lit(1000.0) / whole) / F.lit(10.0)


def mask_card(card: Column, keep: int) -> Column:
    """First ``keep`` characters of the card number followed by '...'.

    This only shortens the number for display; it is not anonymisation.
    """
    return F.concat(F.substring(card.cast("string"), 1, keep), F.lit("..."))
