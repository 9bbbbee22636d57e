"""Time arithmetic and calendar columns, all built-in expressions in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.numeric import int_div, units_to_decimal

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HUNDREDTH_HOUR = 36_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start, end) -> Column:
    """``end - start`` in microseconds (long); NULL if either is NULL."""
    start, end = _col(start), _col(end)
    return F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))


def _rounded_units(micros: Column, unit: int) -> Column:
    """``micros / unit`` rounded half away from zero to an integer (long)."""
    mag = F.abs(micros)
    q = int_div(mag + unit // 2, F.lit(unit))
    return F.when(micros < 0, -q).otherwise(q)


def duration_seconds(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded half away from zero (int).

    2.5 s gives 3 and -2.5 s gives -3, as the generated column of the session
    facts does; the value may be negative.
    """
    return _rounded_units(micros_between(start, end), MICROS_PER_SECOND).cast("int")


def seconds_between(start, end) -> Column:
    """Like :func:`duration_seconds` but as a long, for gaps of any size."""
    return _rounded_units(micros_between(start, end), MICROS_PER_SECOND)


def duration_hours(start, end, out_type: str = "decimal(8,2)") -> Column:
    """Hours from ``start`` to ``end`` rounded half away from zero to 2 places.

    17.999999 s gives 0.00 and 18 s gives 0.01.  A value that does not fit
    ``out_type`` raises (ANSI cast).
    """
    hundredths = _rounded_units(micros_between(start, end), MICROS_PER_HUNDREDTH_HOUR)
    return units_to_decimal(hundredths, 2, out_type)


def hours_from_micros(micros: Column, out_type: str = "decimal(12,2)") -> Column:
    """A microsecond span in hours, rounded half away from zero to 2 places."""
    return units_to_decimal(_rounded_units(micros, MICROS_PER_HUNDREDTH_HOUR), 2, out_type)


def to_day(ts) -> Column:
    """Calendar day (UTC session time zone) of a timestamp."""
    return F.to_date(_col(ts))


def quarter_label(ts) -> Column:
    """Storage quarter of a timestamp, like ``2024_q1`` (UTC)."""
    ts = _col(ts)
    return F.concat(F.year(ts).cast("string"), F.lit("_q"), F.quarter(ts).cast("string"))


def hour_start(ts) -> Column:
    """The UTC hour a timestamp falls in."""
    return F.date_trunc("hour", _col(ts))


def month_start(ts) -> Column:
    """First day of the UTC month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def week_start(ts) -> Column:
    """Monday of the UTC week of a timestamp or date."""
    return F.date_trunc("week", F.to_date(_col(ts)).cast("timestamp")).cast("date")


def day_of_week(day) -> Column:
    """Day of week with Sunday 0 and Saturday 6."""
    return F.dayofweek(_col(day)) - 1


def padded_day_name(day) -> Column:
    """English day name, space-padded to 9 characters (``Monday   ``)."""
    return F.rpad(F.date_format(_col(day), "EEEE"), 9, " ")


def padded_month_name(day) -> Column:
    """English month name, space-padded to 9 characters (``January  ``)."""
    return F.rpad(F.date_format(_col(day), "MMMM"), 9, " ")


def parse_message_time(text) -> Column:
    """Parse a message's timestamp text as UTC; NULL for any other form.

    Accepted forms: ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an
    optional ``Z`` or ``+00:00``; and ``DD.MM.YYYY HH:MM``.
    """
    text = _col(text)
    iso = F.regexp_extract(
        text, r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)?\z", 0
    )
    iso_main = F.regexp_extract(text, r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})", 0)
    frac = F.regexp_extract(text, r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.(\d+)", 1)
    frac6 = F.substring(F.rpad(frac, 6, "0"), 1, 6)
    iso_ts = F.try_to_timestamp(
        F.concat(iso_main, F.lit("."), frac6), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
    dotted = F.regexp_extract(text, r"^\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}\z", 0)
    dotted_ts = F.try_to_timestamp(dotted, F.lit("dd.MM.yyyy HH:mm"))
    return F.when(iso != "", iso_ts).when(dotted != "", dotted_ts)
