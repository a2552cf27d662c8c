"""Calendar helpers that do not depend on the session time zone.

Every helper works on the UTC instant stored in a ``timestamp`` column, so a
report gives the same dates whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def parse_instant(value: str | dt.datetime) -> dt.datetime:
    """An aware UTC datetime from ISO text such as '2025-06-30T12:00:00Z'."""
    if isinstance(value, dt.datetime):
        moment = value
    else:
        moment = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return moment.astimezone(dt.timezone.utc)


def instant(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal for an instant, or the column itself."""
    if isinstance(value, Column):
        return value
    return F.lit(parse_instant(value))


def wall_micros(ts: Column, tz: str) -> Column:
    """Microseconds of the local wall-clock time in ``tz``, counted as if UTC."""
    if tz == "UTC":
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of ``ts`` in time zone ``tz``."""
    days = F.floor(wall_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_weekday(ts: Column, tz: str) -> Column:
    """Weekday of ``ts`` in ``tz``: 0 is Monday, 6 is Sunday."""
    return F.weekday(local_date(ts, tz))


def week_start(d: Column) -> Column:
    """Monday on or before date ``d``."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    """First day of the month of date ``d``."""
    return F.trunc(d, "month")


def midnight(d: Column, tz: str) -> Column:
    """The instant at which date ``d`` starts in time zone ``tz``."""
    utc_midnight = F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))
    if tz == "UTC":
        return utc_midnight
    return F.to_utc_timestamp(utc_midnight, tz)


def month_bounds(ts: Column, tz: str, months_back: int = 0) -> tuple[Column, Column]:
    """Half-open instant range [start, end) of the calendar month of ``ts`` in
    ``tz``, shifted ``months_back`` months into the past."""
    first = month_start(local_date(ts, tz))
    start_day = F.add_months(first, -months_back)
    end_day = F.add_months(first, 1 - months_back)
    return midnight(start_day, tz), midnight(end_day, tz)
