"""Spark-native warehouse for a car-rental franchise.

The package turns the mirrored rental system (rentals, reservations, both
charge ledgers, fleet and dimensions), the landed official COP-per-USD rate
and the hand-captured operational tables into a dimensional model and the
reports built on it. Every job is a function from DataFrames to a
DataFrame, so Catalyst plans each report end to end.
"""

__all__ = ["config", "session"]
