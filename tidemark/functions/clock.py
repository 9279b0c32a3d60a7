"""Instants, exchange-local wall-clock times and run gates.

Instants are ``TIMESTAMP`` values; wall-clock times are ``TIMESTAMP_NTZ``
values that belong with a zone column.  Every function here gives the same
answer whatever the session time zone: run times given as text or naive
``datetime`` are read as UTC, and wall-clock times are taken with
``convert_timezone`` from the instant itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
STAMP_FORMAT = "yyyy/MM/dd-HH:mm:ss"


def instant(value) -> Column:
    """An instant from a column, a UTC ``datetime`` or text such as '2025-03-07 21:00:00'.

    Text or a naive ``datetime`` without an offset is read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        aware = value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
        value = aware.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f") + "Z"
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00Z"
    elif isinstance(value, str):
        text = value.strip()
        has_offset = text.endswith("Z") or (len(text) > 19 and text[19:].lstrip(".0123456789")[:1] in ("+", "-"))
        value = text if has_offset else (text + (" 00:00:00" if len(text) == 10 else "") + "Z")
    else:
        raise TypeError(f"not an instant: {value!r}")
    return F.lit(value).cast("timestamp")


def wall_clock(instant_col: Column, zone: Column | str) -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an instant in an IANA zone."""
    zone_c = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(None, zone_c, instant_col)


def utc_date(instant_col: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(wall_clock(instant_col, "UTC"))


def utc_to_local(instant_col: Column, zone: Column | str) -> Column:
    """Wall-clock time of an instant in a per-row IANA zone (microseconds kept)."""
    return wall_clock(instant_col, zone)


def local_to_utc(local: Column, zone: Column | str) -> Column:
    """The instant of a wall-clock time read in a per-row IANA zone.

    A wall time that occurs twice (the hour repeated when clocks go back) is
    read as standard time, the later of the two instants; a wall time that
    does not occur (skipped when clocks go forward) is read with the offset
    before the change.
    """
    zone_c = F.lit(zone) if isinstance(zone, str) else zone
    first = _instant_of_utc_wall(F.convert_timezone(zone_c, F.lit("UTC"), local))
    later = first + F.expr("INTERVAL 1 HOUR")
    return F.when(wall_clock(later, zone_c) == local, later).otherwise(first)


def _instant_of_utc_wall(wall: Column) -> Column:
    """The instant whose UTC wall-clock time is ``wall``, built from epoch microseconds."""
    days = F.datediff(F.to_date(wall), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * 86400 + F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
    return F.timestamp_micros(seconds * 1000000 + F.date_format(wall, "SSSSSS").cast("long"))


def new_york_stamp(value) -> Column:
    """New York wall time of an instant as ``yyyy/MM/dd-HH:mm:ss`` (fraction dropped)."""
    return F.date_format(wall_clock(instant(value), NEW_YORK), STAMP_FORMAT)


def new_york_date(value) -> Column:
    """The New York calendar date of an instant."""
    return F.to_date(wall_clock(instant(value), NEW_YORK))


def run_stamp(feed_time: Column, as_of) -> Column:
    """The tagged feed's stamp: its own time text, '-', then the New York run time."""
    return F.concat(feed_time, F.lit("-"), new_york_stamp(as_of))


def fx_business_date(instant_col: Column) -> Column:
    """FX business date: the New York date, one day earlier before 17:00 New York time."""
    ny = wall_clock(instant(instant_col), NEW_YORK)
    day = F.to_date(ny)
    return F.when(F.hour(ny) < 17, F.date_sub(day, 1)).otherwise(day)


def calendar_flags(instant_col: Column) -> dict[str, Column]:
    """Run-gate flags of an instant.

    ``in_session``: 09:30 <= New York time < 16:00; ``weekday``: the New York
    date is Monday to Friday; ``quarter_start``: the UTC date is the first day
    of January, April, July or October.
    """
    ny = wall_clock(instant(instant_col), NEW_YORK)
    minutes = F.hour(ny) * 60 + F.minute(ny)
    day = utc_date(instant(instant_col))
    return {
        "in_session": (minutes >= 9 * 60 + 30) & (minutes < 16 * 60),
        "weekday": F.weekday(F.to_date(ny)) < 5,
        "quarter_start": day == F.trunc(day, "quarter"),
    }
