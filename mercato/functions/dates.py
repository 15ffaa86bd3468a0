"""Time helpers that do not depend on the session time zone.

Feed timestamps are instants; calendar questions (day boundaries, weekdays, month cutoffs) are
asked in UTC. Day numbers come from epoch seconds, so the answer is the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Full English weekday names, Monday first (ISO order).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# The marketplace's reference time: reports and checks are evaluated "as of" this instant.
AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def utc_day(ts: Column) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar date."""
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("bigint")


def day_boundaries(start: Column, end: Column) -> Column:
    """UTC calendar-day boundaries crossed from ``start`` to ``end`` (23:59 -> 00:01 is 1)."""
    return (utc_day(end) - utc_day(start)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """Full English weekday name of the instant in UTC (1970-01-01 was a Thursday)."""
    idx = F.pmod(utc_day(ts) + F.lit(3), F.lit(7))  # 0 = Monday
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.element_at(names, (idx + 1).cast("int"))


def instant(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime (naive ones are taken as UTC)."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))


def month_cutoff(as_of: dt.datetime, months: int) -> dt.datetime:
    """Midnight UTC of ``as_of``'s date moved back ``months`` calendar months; a day past the
    target month's end clamps to its last day."""
    d = as_of.astimezone(dt.timezone.utc).date()
    y, m = divmod(d.month - 1 - months, 12)
    year, month = d.year + y, m + 1
    nxt = dt.date(year + (month // 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.datetime(year, month, min(d.day, last), tzinfo=dt.timezone.utc)


def utc_midnight(d: Column) -> Column:
    """A DATE as the instant of its midnight in UTC."""
    return F.timestamp_seconds(F.unix_date(d).cast("bigint") * F.lit(SECONDS_PER_DAY))


def utc_month(ts: Column) -> Column:
    """First day of the instant's UTC calendar month."""
    return F.trunc(F.date_from_unix_date(utc_day(ts).cast("int")), "month")
