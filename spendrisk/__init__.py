"""Behavioural analytics on card transactions, built on Spark DataFrames.

The package cleans a raw card-transaction feed, derives per-card timing,
velocity and spending features with window functions, labels impulsive
purchases with a six-criterion rule, trains a class-balanced random forest,
scores every transaction 0 to 100 and rolls the scores up into card profiles,
risk tiers, advice and report tables.
"""

from spendrisk.config import Config, DEFAULT_CONFIG

__all__ = ["Config", "DEFAULT_CONFIG"]
