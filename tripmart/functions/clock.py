"""Wall-clock arithmetic on timestamp_ntz values.

Trip times are wall-clock readings with no zone. Every expression here works on the
calendar and clock fields of the value itself, so results never depend on the session
time zone or on clock changes: 02:30 on a spring-forward day stays 02:30.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.schemas import PARTS_OF_DAY

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def second_of_day(ts) -> Column:
    """Whole seconds since midnight on the wall clock."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def duration_seconds(start, end) -> Column:
    """Whole-second boundaries crossed from start to end on the wall clock, as a long.

    Every calendar day counts 86,400 seconds; the result is negative when end is
    earlier, and NULL when either side is NULL.
    """
    start, end = _col(start), _col(end)
    days = F.date_diff(F.to_date(end), F.to_date(start)).cast("long")
    by_fields = days * SECONDS_PER_DAY + (second_of_day(end) - second_of_day(start)).cast("long")
    # Reading the clock fields of every trip takes most of a scan's time. unix_timestamp reads a
    # zoneless value as it stands, but cuts fractions towards 1970, which is wrong before that year.
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.when((start >= epoch) & (end >= epoch), F.unix_timestamp(end) - F.unix_timestamp(start)).otherwise(by_fields)


def micros_of_day(ts) -> Column:
    """Microseconds since midnight on the wall clock, fraction of a second kept."""
    ts = _col(ts)
    # Midnight itself isn't made into a timestamp, which would take as long as all the rest.
    days = F.unix_date(F.to_date(ts)) * F.expr("INTERVAL '1' DAY")
    since_midnight = ts - F.lit("1970-01-01").cast("timestamp_ntz") - days
    return (since_midnight * MICROS_PER_SECOND).cast("long")  # an interval becomes whole seconds


def wall_micros(ts) -> Column:
    """Microseconds on the wall clock since the start of 1970, every day counted as 24 hours."""
    return F.unix_date(F.to_date(_col(ts))).cast("long") * (SECONDS_PER_DAY * MICROS_PER_SECOND) + micros_of_day(ts)


def clock_text(micros) -> Column:
    """Fixed-width HH:MM:SS.ffffff text of a micros-of-day value; sorts like the value."""
    micros = _col(micros)
    secs = F.floor(micros / MICROS_PER_SECOND)
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        F.floor(secs / 3600).cast("int"),
        F.floor(F.pmod(secs, 3600) / 60).cast("int"),
        F.pmod(secs, 60).cast("int"),
        F.pmod(micros, MICROS_PER_SECOND).cast("int"),
    )


def micros_from_clock_text(text) -> Column:
    """Inverse of clock_text."""
    text = _col(text)
    h = F.substring(text, 1, 2).cast("long")
    m = F.substring(text, 4, 2).cast("long")
    s = F.substring(text, 7, 2).cast("long")
    frac = F.substring(text, 10, 6).cast("long")
    return (h * 3600 + m * 60 + s) * MICROS_PER_SECOND + frac


def hour_of_micros(micros) -> Column:
    return F.floor(_col(micros) / (3600 * MICROS_PER_SECOND)).cast("int")


def part_of_day(hour) -> Column:
    """'night', 'morning', 'afternoon' or 'evening' for an hour 0-23; NULL otherwise."""
    hour = _col(hour)
    expr = None
    for first, last, label in PARTS_OF_DAY:
        cond = (hour >= first) & (hour <= last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def weekday_name(date) -> Column:
    """English three-letter weekday, 'Mon'..'Sun'."""
    return F.dayname(_col(date))


def month_name(date) -> Column:
    """English three-letter month, 'Jan'..'Dec'."""
    return F.monthname(_col(date))
