"""Brokerage account analytics on Spark: assets, profit and their trends from change logs."""

__version__ = "0.1.0"
