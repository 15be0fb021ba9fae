"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# point (or a leading point), optional exponent, white space around allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def round_half_away(col: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    Scaling then rounding to a whole number gives the same double as other
    engines' ``round(x, n)`` on the binary value, so results compare exactly.
    """
    scale = float(10**digits)
    return F.round(col * F.lit(scale)) / F.lit(scale)


def is_finite(col: Column) -> Column:
    """True for a number that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def decimal_text_to_double(text: Column) -> Column:
    """The double a decimal-number text reads as; null for any other text or a
    value that is not finite (such as an overflowing exponent)."""
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    return F.when(is_finite(value), value)


def positive_price(col: Column) -> Column:
    """Staging's price test: present, not NaN and above zero."""
    return col.isNotNull() & ~F.isnan(col) & (col > 0)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is zero or null."""
    return F.try_divide(num, den)


def exact_mean(col: Column, scale: int = 12) -> Column:
    """Mean of a column of prices or percentages, independent of row order.

    Values are summed as decimals (exact for inputs with at most ``scale``
    decimals), so the result does not depend on how rows are partitioned or
    in which order partial sums meet; the exact sum is then divided by the
    count. A group with a NaN, an infinite value, or one too large or too small
    for such a decimal gets the floating-point mean instead, and so does one
    whose sum is too large.
    """
    exact_sum = F.try_sum(col.try_cast(f"decimal(38,{scale})"))
    plain = F.count_if(~fits_decimal(col, 38, scale))
    return F.when((plain > 0) | exact_sum.isNull(), F.avg(col)).otherwise(F.try_divide(exact_sum.cast("double"), F.count(col)))


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """Whether a decimal holds the number to twelve digits (null stays null)."""
    held = col.try_cast(f"decimal({precision},{scale})").cast("double")
    return F.when(col.isNotNull(), F.coalesce(F.abs(held - col) <= F.abs(col) * 1e-12, F.lit(False)))
