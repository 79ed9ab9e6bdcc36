"""Money, ratio and rounding expressions.

Spark's decimal ``round`` is half away from zero, the rounding the source
reports use. Ratios go through ``try_divide`` so a zero divisor gives NULL
instead of an ANSI error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, scale: int = 2, precision: int = 18) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(col_(c), scale).cast(f"decimal({precision},{scale})")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def pct(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """round(100 * num / den, scale) as a double; NULL when den is 0.

    The ratio is formed in exact decimal arithmetic before rounding, so
    ties round the same way whatever the engine's double formatting.
    """
    # Decimals of this width leave ten digits or more to the quotient, so it is rounded only once.
    n = (col_(num).cast("decimal(26,6)") * F.lit(100)).cast("decimal(28,6)")
    q = F.try_divide(n, col_(den).cast("decimal(26,6)"))
    return F.round(q, scale).cast("double")


def dec_ratio(num: Column | str, den: Column | str, scale: int = 2, precision: int = 28) -> Column:
    """round(num / den, scale) as a decimal; NULL when den is 0 or NULL."""
    q = F.try_divide(col_(num).cast("decimal(26,6)"), col_(den).cast("decimal(26,6)"))
    return F.round(q, scale).cast(f"decimal({precision},{scale})")


def usd_only(value: Column | str, currency: Column | str) -> Column:
    """The value when the currency is USD, else NULL."""
    return F.when(col_(currency) == F.lit("USD"), col_(value))
