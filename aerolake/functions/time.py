"""Timestamp parsing, formatting and arithmetic as JVM-side column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two ISO-8601 forms found in the sources: '2026-08-15T14:22:05Z' in documents
# and seeds, '2026-08-15 14:22:05+00:00' in flight snapshots of the lake.
ISO_FORMS = ("yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd HH:mm:ssXXX")
ISO_UTC_OUT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fractions: bool = False) -> Column:
    """ISO text in either source form to a UTC instant.

    Null, empty or blank text, and text in any other form, give null. The offset
    in the text fixes the instant, so the session time zone plays no part. With
    ``fractions`` the seconds may have six decimals.
    """
    text = _col(c)
    forms = [f.replace("ss", "ss[.SSSSSS]") if fractions else f for f in ISO_FORMS]
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in forms])


def utc_wall_clock(c) -> Column:
    """An instant as its UTC wall-clock time (timestamp without zone)."""
    seconds = _micros(c).cast("decimal(20,0)") / F.lit(1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _micros(c) -> Column:
    """Microseconds since 1970 UTC; clock changes of the session zone play no part."""
    return F.unix_micros(_col(c).cast("timestamp"))


def utc_hour(c) -> Column:
    """Hour 0-23 of an instant in UTC, whatever the session time zone."""
    return F.hour(utc_wall_clock(c))


def format_iso_utc(c, fractions: bool = False) -> Column:
    """Instant as 'yyyy-MM-ddTHH:mm:ssZ' in UTC.

    Fractions of a second are dropped, or with ``fractions`` written as six
    decimals where there are any.
    """
    wall = utc_wall_clock(c)
    whole = F.date_format(wall, ISO_UTC_OUT)
    if not fractions:
        return whole
    exact = F.date_format(wall, ISO_UTC_OUT.replace("ss", "ss.SSSSSS"))
    return F.when(_micros(c) % 1_000_000 != 0, exact).otherwise(whole)


def minutes_between(start, end, whole: bool = False) -> Column:
    """Minutes from ``start`` to ``end``.

    Fractional by default (microsecond difference / 60e6, negative when ``end`` is
    earlier); with ``whole=True`` the elapsed whole minutes, truncated toward zero.
    """
    if whole:
        return F.call_function("div", _micros(end) - _micros(start), F.lit(60_000_000))
    return (_micros(end) - _micros(start)) / F.lit(60_000_000.0)


def trailing_window(ts, days: int, as_of: dt.datetime | Column | None = None) -> Column:
    """True when ``ts`` is strictly after ``as_of - days``; no upper bound."""
    if as_of is None:
        ref = F.current_timestamp()
    elif isinstance(as_of, Column):
        ref = as_of
    else:
        ref = F.lit(as_of_instant(as_of))
    return _col(ts) > ref - F.make_dt_interval(F.lit(days))


def as_of_instant(value) -> dt.datetime:
    """A reference time as an aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def iso_text_lower_bound(text, days: int, as_of) -> Column:
    """A cheap necessary condition for ``parse_timestamp(text) > as_of - days``.

    Both ISO forms begin with the date, so their text sorts by date. Comparing
    the raw text with the date one day before the window start (covering any
    zone offset in the text) is a plain string predicate that Parquet pushes
    down to skip row groups; the exact test on the parsed instant still decides.
    Without a fixed ``as_of`` the bound is always true.
    """
    if as_of is None or isinstance(as_of, Column):
        return F.lit(True)
    start = as_of_instant(as_of) - dt.timedelta(days=days + 1)
    return _col(text) >= F.lit(start.strftime("%Y-%m-%d"))
