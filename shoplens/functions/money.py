"""Money as exact decimals.

Source amounts are doubles that normally hold whole cents. Casting a double to
``decimal(18,2)`` rounds its shortest decimal text half-up, so ``12.345`` becomes
``12.35``; sums of ``decimal(18,2)`` are ``decimal(28,2)`` and never depend on the
order in which partitions are added up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"


def cents(col: Column | str) -> Column:
    """An amount rounded half-up to cents as ``decimal(18,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """Sum of amounts, each rounded to cents first; null when all are null."""
    return F.sum(cents(col)).cast(MONEY_SUM)


def ratio_half_up(num: Column, den: Column, scale: int, result_type: str) -> Column:
    """``num / den`` rounded half-up to ``scale`` places; null when ``den`` is 0 or null.

    Pass decimals, or counts cast to ``decimal(20,0)``: Spark's decimal division
    then keeps at least ten fraction digits, so the final half-up rounding is
    exact in practice.
    """
    return F.round(num / F.nullif(den, F.lit(0)), scale).cast(result_type)


def count_decimal(col: Column) -> Column:
    """A count as ``decimal(20,0)``, the divisor type for exact ratios."""
    return col.cast("decimal(20,0)")


def mean_half_up(values: Column, scale: int = 2, result_type: str = "decimal(4,2)") -> Column:
    """Aggregate: mean of the non-null integer values, rounded half-up.

    An exact integer sum over a count (``decimal(38,18)`` quotient), not a
    double average, so ties round up exactly.
    """
    total = F.sum(values).cast("decimal(20,0)")
    n = F.count(values).cast("decimal(20,0)")
    return F.round(total / F.nullif(n, F.lit(0)), scale).cast(result_type)


def currency_text(col: Column | str) -> Column:
    """Currency text such as ``$1,367.00`` or ``$-5.00``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(c.cast("decimal(38,2)"), 2))
