"""Event-time parsing.

``eventDate`` is free text. A value is a valid time only if the whole text is
ISO 8601: ``yyyy-MM-dd``, optionally ``T`` or a space and ``HH:mm``,
``HH:mm:ss`` or ``HH:mm:ss.fraction``, optionally ``Z`` or ``+hh:mm`` /
``-hh:mm``. Without an offset the time is UTC. Impossible dates (30 February,
hour 24) are invalid. Parsing is per row, so the result never depends on which
shape happens to come first in a file.

Every plan that uses these expressions must be analysed in a UTC session
(see :func:`sightline.session.use_utc`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"
_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with_seconds(c: Column) -> Column:
    """A text of the ISO shape with ``:00`` after the minutes where it has a time without seconds."""
    minutes_only = (F.length(c) > 10) & (F.substring(c, 17, 1) != ":")
    return F.when(minutes_only, F.concat(F.substring(c, 1, 16), F.lit(":00"), F.substring(c, 17, 6))).otherwise(c)


def utc_time(c: Column | str = "eventDate") -> Column:
    """The event time as a UTC timestamp; null for anything that is not valid ISO 8601."""
    c = _col(c)
    return F.when(c.rlike(ISO_EVENT_TIME), _with_seconds(c).try_cast("timestamp"))


def local_time(c: Column | str = "eventDate") -> Column:
    """The event time on its own clock, offset ignored, as a zone-free timestamp.

    Valid only where :func:`utc_time` is valid.
    """
    c = _col(c)
    wall = F.regexp_replace(_with_seconds(c), _OFFSET, "").try_cast("timestamp_ntz")
    return F.when(utc_time(c).isNotNull(), wall)


def local_date_text(c: Column | str = "eventDate") -> Column:
    """The calendar date written in a valid event time (``yyyy-MM-dd``), offset ignored."""
    c = _col(c)
    return F.when(utc_time(c).isNotNull(), F.substring(c, 1, 10))


def date_text(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``; null stays null."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def rebuilt_time(year: Column | str = "year", month: Column | str = "month", day: Column | str = "day") -> Column:
    """Midnight UTC of (year, month or 6, day or 15); null if year is null or the date does not exist."""
    y, m, d = _col(year), _col(month), _col(day)
    text = F.format_string("%04d-%02d-%02d", y, F.coalesce(m, F.lit(6)), F.coalesce(d, F.lit(15)))
    return F.when(
        y.isNotNull() & y.between(1, 9999) & F.coalesce(m, F.lit(6)).between(1, 12) & F.coalesce(d, F.lit(15)).between(1, 31),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd")),
    )


def months_before(as_of: dt.date | str, months: int) -> Column:
    """Midnight UTC of ``as_of`` minus ``months`` calendar months, day clamped to the month end."""
    return F.add_months(F.lit(str(as_of)).cast("date"), -months).cast("timestamp")


def years_before(as_of: dt.date | str, years: int) -> Column:
    """Midnight UTC of ``as_of`` minus ``years`` calendar years (29 February becomes the 28th)."""
    return months_before(as_of, 12 * years)


def month_start_text(ts: Column | str) -> Column:
    """First day of the timestamp's UTC month as ``yyyy-MM-dd``."""
    return F.date_format(F.date_trunc("month", _col(ts)), "yyyy-MM-dd")


# DuckDB SQL text with the same meaning, for the reference queries the tests run.
def sql_utc_time(expr: str = "eventDate") -> str:
    zoned = (
        f"CASE WHEN length({expr}) = 10 THEN {expr} || 'T00:00:00+00:00' "
        f"WHEN regexp_matches({expr}, '{_OFFSET}') THEN {expr} ELSE {expr} || '+00:00' END"
    )
    return (
        f"(CASE WHEN regexp_full_match({expr}, '{ISO_EVENT_TIME}') "
        f"THEN timezone('UTC', try_cast({zoned} AS TIMESTAMPTZ)) END)"
    )


def sql_date_text(ts_expr: str) -> str:
    return f"strftime({ts_expr}, '%Y-%m-%d')"
