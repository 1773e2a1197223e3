"""Time columns: minute buckets, wall-clock labels, day parts and text dates.

All functions return Column expressions that stay inside whole-stage codegen.
They assume a UTC session zone (``dockflow.session.ensure_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed wall-clock shift of the original batch job: UTC minus four hours.
DEFAULT_OFFSET = "-04:00"

_MINUTE_MICROS = 60 * 1000 * 1000


def minute_bucket(instant: Column) -> Column:
    """Truncate an instant to its minute (truncation, never rounding).

    Computed on epoch microseconds so the result does not depend on the
    session zone: ``12:00:59.999`` stays in minute ``12:00``.
    """
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MINUTE_MICROS)))


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(instant)


def wall_clock(instant: Column, zone: str = DEFAULT_OFFSET) -> Column:
    """Wall-clock time (``timestamp_ntz``) of an instant in ``zone``.

    ``zone`` is a fixed offset such as ``-04:00`` (the original four-hour
    shift), ``UTC`` (no shift) or a region name such as ``America/New_York``
    (daylight saving applied; two autumn minutes can share one label).
    """
    utc_wall = instant.cast("timestamp_ntz")
    if zone in ("UTC", "Z", "+00:00"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def shift_minutes(ts: Column, minutes: int) -> Column:
    """Add a whole number of minutes to a timestamp."""
    if minutes == 0:
        return ts
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes), F.lit(0))


def hour_fraction(ts: Column) -> Column:
    """Hour of day plus minutes as a fraction: 19:30 -> 19.5."""
    return F.hour(ts).cast("double") + F.minute(ts).cast("double") / F.lit(60.0)


def meridiem(hour_frac: Column) -> Column:
    """``AM`` before noon (midnight included), ``PM`` from noon on."""
    return F.when(hour_frac < 12, F.lit("AM")).otherwise(F.lit("PM"))


def is_daytime(hour_frac: Column) -> Column:
    """Daytime strictly between 06:00 and 20:00: 06:00 is night, 06:01 day."""
    return (hour_frac > 6) & (hour_frac < 20)


# Month/day/year text with a 24-hour clock, as the feed writes event hours:
# month, day and hour take one or two digits, minute and second two.
US_DATETIME_PATTERN = "M/d/yyyy H:mm:ss"
_US_DATETIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def parse_us_datetime(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm:ss`` text to ``timestamp_ntz``; anything else is null.

    Empty text, text of another shape and impossible dates (February 30)
    give null rather than an error or a rolled-over date.
    """
    parsed = F.try_to_timestamp(text, F.lit(US_DATETIME_PATTERN)).cast("timestamp_ntz")
    return F.when(text.rlike(_US_DATETIME_SHAPE), parsed)


# ISO-8601 instants: a date, a time with up to nine digits of a second, and Z or an offset.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def parse_iso_instant(text: Column) -> Column:
    """Parse ISO-8601 instant text strictly, to microseconds; impossible dates give null."""
    offset = F.regexp_replace(F.translate(text, ",", "."), r"(T.*[+-][0-9]{2})([0-9]{2})$", "$1:$2")
    whole = F.regexp_replace(offset, r"(T.*[+-][0-9]{2})$", "$1:00")
    return F.when(text.rlike(_ISO_INSTANT), whole.try_cast("timestamp"))
