"""Rounding and number formatting that match round-half-even on the exact binary value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _format(x: Column, pattern: str) -> Column:
    """``format_number`` with a decimal pattern (no grouping separators)."""
    return F.call_function("format_number", x, F.lit(pattern))


def round_half_even(x: Column, decimals: int) -> Column:
    """Round like Python's ``round(x, n)``: ties to even on the exact binary value.

    ``format_number`` with a pattern formats the exact double with half-even rounding,
    which ``round``/``bround`` (decimal based) do not.
    """
    pattern = "0" if decimals == 0 else "0." + "0" * decimals
    return _format(x, pattern).cast("double")


def share_pct(count: Column, total: Column, decimals: int = 1) -> Column:
    """count / total * 100, rounded half-even; null when total is 0 or null."""
    return round_half_even(F.try_divide(count.cast("double"), total.cast("double")) * 100, decimals)


def compact_count(n: Column) -> Column:
    """Compact account count: 1.2B, 3.4M, 12K (half-even rounding), else the plain number."""
    d = n.cast("double")
    return (F.when(n >= 1_000_000_000, F.concat(_format(d / 1e9, "0.0"), F.lit("B")))
             .when(n >= 1_000_000, F.concat(_format(d / 1e6, "0.0"), F.lit("M")))
             .when(n >= 1_000, F.concat(_format(d / 1e3, "0"), F.lit("K")))
             .otherwise(n.cast("string")))
