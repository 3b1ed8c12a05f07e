"""Display text for the current-conditions panel and the chart labels.

Numbers are written from whole hundredths with string functions, so the
text is exact and does not depend on how the JVM prints doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nimbusline.functions.convert import hundredths

# Units the page appends to each value.  Temperature and wind direction take
# no space before the unit; the others do.
UNIT_CELSIUS = "°C"
UNIT_DEGREE = "°"
UNIT_PERCENT = " %"
UNIT_PRESSURE = " hPa"
UNIT_SPEED = " m/s"
UNIT_DISTANCE = " meters"

AVERAGE_LABEL_PREFIX = "Avg Temp: "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_cents(cents: Column) -> tuple[Column, Column, Column]:
    sign = F.when(cents < 0, F.lit("-")).otherwise(F.lit(""))
    mag = F.abs(cents)
    whole = (mag / 100).cast("bigint").cast("string")
    frac = F.lpad((mag % 100).cast("string"), 2, "0")
    return sign, whole, frac


def short_decimal_from_cents(cents: str | Column) -> Column:
    """Shortest text of a whole-hundredths value with at least one decimal.

    2700 -> ``27.0``, 804 -> ``8.04``, -350 -> ``-3.5``, 5 -> ``0.05``.
    """
    c = _col(cents)
    sign, whole, frac = _split_cents(c)
    frac = F.when(F.substring(frac, 2, 1) == "0", F.substring(frac, 1, 1)).otherwise(frac)
    return F.when(c.isNotNull(), F.concat(sign, whole, F.lit("."), frac))


def fixed2_from_cents(cents: str | Column) -> Column:
    """Text of a whole-hundredths value with exactly two decimals (``-0.50``)."""
    c = _col(cents)
    sign, whole, frac = _split_cents(c)
    return F.when(c.isNotNull(), F.concat(sign, whole, F.lit("."), frac))


def rounded_text(value: str | Column) -> Column:
    """Round a reading as the page does and write it in its shortest form."""
    return short_decimal_from_cents(hundredths(value))


def with_unit(text: Column, unit: str) -> Column:
    """Append a unit; a null value gives a null label."""
    return F.when(text.isNotNull(), F.concat(text, F.lit(unit)))


def integer_label(value: str | Column, unit: str) -> Column:
    return with_unit(_col(value).cast("bigint").cast("string"), unit)


def temperature_label(celsius: str | Column) -> Column:
    return with_unit(rounded_text(celsius), UNIT_CELSIUS)


def wind_label(speed: str | Column) -> Column:
    return with_unit(rounded_text(speed), UNIT_SPEED)


def average_label(mean_celsius: str | Column) -> Column:
    """``Avg Temp: 12.57°C``: the mean rounded half to even, two decimals."""
    return with_unit(
        F.concat(F.lit(AVERAGE_LABEL_PREFIX), fixed2_from_cents(hundredths(mean_celsius))), UNIT_CELSIUS
    )
