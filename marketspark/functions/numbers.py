"""Number parsing and the two rounding rules of the stored series.

Stored series were rounded two different ways: prices and premiums of history tables
by scaling and rounding half to even (``round_scaled``), spot premiums and candle
closes by rounding the exact binary value to the nearest decimal (``round_exact``).
Spark's ``round`` and ``bround`` match neither, so both are spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare
# fraction. No exponent, no NaN or Infinity, no type suffix (Java would read "1d").
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
# The same with an exponent, as CSV writers store large and small doubles.
STORED_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(text: Column | str, pattern: str = DECIMAL_TEXT) -> Column:
    """Read decimal text as a double; anything else is NULL: NaN, infinities, exponents, and
    more digits than a double can hold."""
    t = _col(text)
    number = t.try_cast("double")
    finite = F.abs(number) < float("inf")
    if pattern == DECIMAL_TEXT:  # so few digits always fit, which spares reading them twice
        finite = (F.length(t) < 309) | finite
    return F.when(t.rlike(pattern) & finite, number)


def parse_stored(text: Column | str) -> Column:
    """As ``parse_decimal``, exponents allowed: ``1.6828E8`` is a number."""
    return parse_decimal(text, STORED_TEXT)


def round_scaled(c: Column | str, places: int) -> Column:
    """Scale by 10^places, round half to even, unscale: rint(x * 10^n) / 10^n.

    Adding 0.0 turns a negative zero into zero so it cannot change a hash or a key.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round_exact(c: Column | str, places: int) -> Column:
    """Round the exact binary value of a double to ``places`` decimals, ties to even, as a
    language's built-in ``round`` does: 2.675 is stored below the tie and gives 2.67.

    ``x * 10^n`` is itself rounded and may land on a tie that the exact product misses. Its
    error is exact when ``x`` is split into two short halves, and its sign settles the tie.
    """
    x, scale = _col(c), float(10**places)
    scaled = x * F.lit(scale)
    high = x * F.lit(134217729.0) - (x * F.lit(134217729.0) - x)  # the upper 26 bits of x
    error = (high * F.lit(scale) - scaled) + (x - high) * F.lit(scale)
    below = F.floor(scaled).cast("double")
    tie = scaled - below == 0.5
    rounded = F.when(tie & (error > 0), below + 1.0).when(tie & (error < 0), below).otherwise(F.rint(scaled))
    # From 2^52 on a double has no fraction left to round.
    return F.when(F.abs(scaled) < F.lit(2.0**52), rounded / F.lit(scale)).otherwise(x) + F.lit(0.0)


def parse_amount(text: Column | str) -> Column:
    """Read an amount such as ``' 1,310.50원'``: trim spaces and tabs, drop ',' and '원'."""
    t = F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+$", "")
    t = F.regexp_replace(t, "[,원]", "")
    return parse_decimal(t)


def first_number(text: Column | str) -> Column:
    """First maximal run of digits, commas and dots, commas removed, read as a double."""
    run = F.regexp_extract(_col(text), r"[0-9,.]+", 0)
    return parse_decimal(F.regexp_replace(run, ",", ""))


def parse_prefix_number(text: Column | str, as_int: bool = False) -> Column:
    """Leading number after whitespace: optional sign, digits, optional fraction.

    The integer form is the integer part, truncated toward zero (``'45.9'`` gives 45);
    text without leading digits gives NULL.
    """
    t = _col(text)
    if as_int:
        digits = F.regexp_extract(t, r"^\s*([+-]?\d+)", 1)
        return F.when(digits != "", digits.try_cast("int") + F.lit(0))
    number = F.regexp_extract(t, r"^\s*([+-]?\d+(\.\d+)?)", 1)
    return F.when(number != "", number.try_cast("double") + F.lit(0.0))


def premium_percent(local: Column | str, foreign: Column | str, fx: Column | str) -> Column:
    """(local / (foreign * fx) - 1) * 100, NULL when the divisor is zero or NULL."""
    divisor = _col(foreign) * _col(fx)
    return (F.try_divide(_col(local), F.when(divisor != 0, divisor)) - F.lit(1.0)) * F.lit(100.0)


# Grams per troy ounce, in the shortened form the gold premium has always used.
GRAMS_PER_OUNCE = 31.1035


def price_per_gram(usd_per_ounce: Column | str, fx: Column | str) -> Column:
    """Local-currency price per gram of an ounce price: (usd / 31.1035) * fx."""
    return (_col(usd_per_ounce) / F.lit(GRAMS_PER_OUNCE)) * _col(fx)
