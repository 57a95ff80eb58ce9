"""Column expressions shared by the operators; all are built-in Spark functions."""

from spendrisk.functions.columns import (
    clean_text,
    epoch_seconds,
    mask_card,
    parse_amount,
    parse_wallclock,
    percent,
    round_half_even,
    sum_money,
    to_cents,
)

__all__ = [
    "clean_text",
    "epoch_seconds",
    "mask_card",
    "parse_amount",
    "parse_wallclock",
    "percent",
    "round_half_even",
    "sum_money",
    "to_cents",
]
