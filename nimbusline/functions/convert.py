"""Column expressions for units, rounding and time.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run vectorised on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset between the Kelvin and Celsius scales.
KELVIN_OFFSET = 273.15

# The only time text the store writes: a local clock to the second, no zone.
DT_FORMAT = "yyyy-MM-dd HH:mm:ss"
DT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(temp: str | Column = "temp") -> Column:
    """Celsius in double precision from a 32-bit Kelvin value.

    The float is widened first, so 300.15 K gives 26.999993896484398.
    """
    return _col(temp).cast("double") - F.lit(KELVIN_OFFSET)


def narrow_to_float(c: str | Column) -> Column:
    """Narrow a double to the store's 32-bit FLOAT column type."""
    return _col(c).cast("float")


def hundredths(c: str | Column) -> Column:
    """A reading in whole hundredths, rounded half to even, as a BIGINT.

    The value is widened to double, multiplied by 100 and rounded with
    ``rint``, the same steps as the page's two-decimal rounding.  NaN and null
    give null, and so does a reading too large for a BIGINT of hundredths or
    infinite, which no instrument can have measured.  Integer hundredths keep
    sums exact and order independent.
    """
    x = _col(c).cast("double")
    return F.when(~F.isnan(x), F.rint(x * F.lit(100.0))).try_cast("bigint")


def round2(c: str | Column) -> Column:
    """Round to two decimals, ties to even; never returns -0.0."""
    return hundredths(c) / F.lit(100.0)


def mean_of_hundredths(cents: str | Column) -> Column:
    """Mean of whole-hundredth values as a double, null when there are none.

    Summing integers is exact, so the mean does not depend on the order in
    which partial sums meet.
    """
    c = _col(cents)
    return F.sum(c) / (F.count(c) * F.lit(100.0))


def event_time(dt: str | Column = "dt") -> Column:
    """Parse dt text of exactly the form yyyy-MM-dd HH:mm:ss as a time.

    Any other text (epoch digits, ISO text with T or Z, padding) gives null
    rather than failing the job.  Read in the session zone, which jobs pin to
    UTC.
    """
    d = _col(dt)
    return F.when(d.rlike(DT_PATTERN), F.try_to_timestamp(d, F.lit(DT_FORMAT)))


def utc_date(ts: str | Column = "event_time") -> Column:
    """The calendar day of a time in the session zone (UTC in jobs)."""
    return F.to_date(_col(ts))


def clock_text(ts: str | Column) -> Column:
    """A time as yyyy-MM-dd HH:mm:ss text; the fraction of a second is dropped."""
    return F.date_format(_col(ts), DT_FORMAT)


def hour_minute(epoch_seconds: str | Column, tz: str = "UTC") -> Column:
    """Epoch seconds shown as HH:mm in the zone ``tz``.

    ``from_utc_timestamp`` shifts the instant so that formatting it in a UTC
    session shows the wall clock of ``tz``.
    """
    ts = F.timestamp_seconds(_col(epoch_seconds).cast("bigint"))
    if tz.upper() != "UTC":
        ts = F.from_utc_timestamp(ts, F.lit(tz))
    return F.date_format(ts, "HH:mm")
