"""Column expressions for timestamps, fetch stamps and lead times.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert naive timestamps through the
session time zone, which shifts them around DST transitions. This module avoids that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from foregauge.schemas import TIMESTAMP

# Target times look like 2026-07-30T11:00 (seconds optional), fetch stamps like 2026-07-30_11-00.
TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d)?\z"
STAMP_PATTERN = r"\A(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)\z"

EPOCH = date(1970, 1, 1)
HOURS_PER_DAY = 24
MICROS_PER_HOUR = 3_600_000_000


def to_naive_utc(value: datetime | str) -> datetime:
    """Convert a datetime or ISO string to naive UTC. Naive input is assumed to be UTC already."""
    dt = datetime.fromisoformat(value) if isinstance(value, str) else value
    return dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())


def timestamp_literal(value: datetime | str) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``F.lit`` would apply the system time zone to a datetime."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(value).isoformat()}'")


def parse_time(text: Column) -> Column:
    """Parse a target time, returning null unless it is a valid timestamp in the exact format."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast(TIMESTAMP))


def format_time(moment: Column) -> Column:
    """Format a timestamp as :func:`parse_time` expects, omitting the seconds if they are zero."""
    return F.regexp_replace(
        F.replace(moment.cast("string"), F.lit(" "), F.lit("T")), ":00$", ""
    )


def parse_stamp(text: Column) -> Column:
    """Parse a fetch stamp, returning null unless it is a valid timestamp in the exact format."""
    iso_text = F.regexp_replace(text, STAMP_PATTERN, "$1T$2:$3")
    return F.when(text.rlike(STAMP_PATTERN), parse_time(iso_text))


def format_stamp(moment: Column) -> Column:
    """Format a timestamp as the fetch stamp that :func:`parse_stamp` expects."""
    return F.format_string(
        "%04d-%02d-%02d_%02d-%02d", *_date_hour_parts(moment), F.minute(moment)
    )


def floor_to_hour(moment: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.make_timestamp_ntz(*_date_hour_parts(moment), F.lit(0), F.lit(0))


def epoch_hour(moment: Column) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return F.unix_date(moment.cast("date")) * HOURS_PER_DAY + F.hour(moment)


def hour_bit(moment: Column) -> Column:
    """Encode the hour of day as one of 24 bits, so ``bit_or`` cheaply gives a group's hours."""
    return F.call_function("shiftleft", F.lit(1), F.hour(moment))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_hours_between(start: Column, end: Column) -> Column:
    """Return hours from ``start`` to ``end``, truncated toward zero: +/-30 minutes is 0."""
    return F.call_function("div", end - start, F.expr("INTERVAL '1' HOUR"))


def lead_day(lead_time: Column) -> Column:
    """Bucket a positive lead time by day: 1 to 23 hours is day 0, and 168 hours is day 7."""
    return F.call_function("div", lead_time, F.lit(HOURS_PER_DAY))


def _date_hour_parts(moment: Column) -> list[Column]:
    return [F.year(moment), F.month(moment), F.dayofmonth(moment), F.hour(moment)]
