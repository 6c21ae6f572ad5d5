"""Number formatting that matches Python's decimal conversions.

``format_number`` rounds half-even on the exact binary value of the double, which
is what Python's ``round`` and ``'{:.2f}'`` do (0.125 -> 0.12, 2.675 -> 2.67).
Casting a double to decimal or ``round`` would round the shortest decimal text
half-up instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, places: int) -> Column:
    """Text with ``places`` decimals, no grouping separators."""
    return F.regexp_replace(F.format_number(x, places), ",", "")


def round_exact(x: Column, places: int) -> Column:
    """Double nearest to ``x`` rounded to ``places`` decimals, ties to even, decided
    by the exact binary value."""
    return fixed(x, places).cast("double")


def plain_decimal(x: Column, places: int = 4) -> Column:
    """Shortest plain decimal text of a value already rounded to ``places`` decimals,
    with at least one digit after the point and no exponent (0.5, 0.1234, 0.0001)."""
    trimmed = F.regexp_replace(fixed(x, places), "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)
