"""Time text parsing and day arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepted feed time text: a date, optionally a time with an optional fraction, then an
# optional zone (Z, +hh:mm / -hh:mm, or " UTC").  Naive times are UTC.
TIME_TEXT = (r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(\.\d+)?)?"
             r"(Z| UTC|[+-]\d{2}:\d{2})?$")

# The usual form: date and time, in UTC.  All of it but the zone can be cast as it stands.
UTC_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?: UTC|Z)?\z"


def parse_time(text: Column) -> Column:
    """Parse feed time text to a timestamp; null for anything outside the accepted forms.

    The text is first checked against the accepted shape (a bare cast would also take
    forms like ``2026`` or ``10:00:00``), then rebuilt with an explicit zone so the result
    does not depend on the session time zone.  Impossible dates cast to null.  The usual
    form takes one match; only other forms are taken apart.
    """
    day = F.regexp_extract(text, TIME_TEXT, 1)
    clock = F.regexp_extract(text, TIME_TEXT, 2)
    fraction = F.regexp_extract(text, TIME_TEXT, 3)
    zone = F.regexp_extract(text, TIME_TEXT, 4)
    iso = F.concat(
        day, F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        fraction,
        F.when((zone == "") | (zone == " UTC"), F.lit("Z")).otherwise(zone),
    )
    usual = F.concat(F.rtrim(text, F.lit(" UTCZ")), F.lit("Z"))
    return F.when(text.rlike(UTC_TEXT), usual.try_cast("timestamp")).when(text.rlike(TIME_TEXT), iso.try_cast("timestamp"))


def is_bad_time(text: Column, parsed: Column, nullable: bool = False) -> Column:
    """True when a time field breaks its rule: unparseable, or null where a value is required."""
    if nullable:
        return text.isNotNull() & parsed.isNull()
    return parsed.isNull()


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * MICROS_PER_DAY)


def whole_days(start: Column, end: Column) -> Column:
    """Elapsed whole days from start to end, truncated toward zero (negative kept)."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    days = micros / F.lit(MICROS_PER_DAY)
    return F.when(days >= 0, F.floor(days)).otherwise(F.ceil(days)).cast("long")


def plus_days(ts: Column, days: int) -> Column:
    """Timestamp shifted by a whole number of 24-hour days."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * MICROS_PER_DAY))
