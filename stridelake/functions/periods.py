"""Calendar keys for the rollup grains, computed as JVM-side column expressions.

Days are UTC days taken from epoch microseconds, so results never depend on the
session time zone. Weeks are ISO weeks (Monday to Sunday, week-year per ISO 8601).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

GRAINS = ("day", "week", "month", "year")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column | str, micros: bool = False) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, with six decimals if `micros`."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    of_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    second = F.floor(of_day / 1_000_000)
    clock = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    text = F.format_string("%s %02d:%02d:%02d" + (".%06d" if micros else ""), utc_date(ts).cast("string"), *clock, *([of_day % 1_000_000] if micros else []))
    return F.when(ts.isNotNull(), text)


def day_key(d: Column) -> Column:
    """Compact day key, e.g. 20260131."""
    return F.date_format(d, "yyyyMMdd")


def iso_week_key(d: Column) -> Column:
    """ISO week key 'YYYY-Www' with the ISO week-year (2027-01-01 is 2026-W53)."""
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))


def month_key(d: Column) -> Column:
    """Calendar month key 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


def year_key(d: Column) -> Column:
    """Calendar year as an integer."""
    return F.year(d)


def week_start(d: Column) -> Column:
    """Monday of the ISO week holding `d`."""
    return F.date_sub(d, F.weekday(d))


def week_end(d: Column) -> Column:
    """Sunday of the ISO week holding `d`."""
    return F.date_add(week_start(d), 6)


def previous_week_key(d: Column) -> Column:
    return iso_week_key(F.date_sub(d, 7))


def previous_month_key(d: Column) -> Column:
    return month_key(F.date_sub(F.trunc(d, "month"), 1))


def previous_year(d: Column) -> Column:
    return F.year(d) - 1


def period_bounds(day: dt.date, grain: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC instant range [start, end) of the day, ISO week, month or year holding `day`.

    Returned as timezone-aware datetimes so they become timestamp literals that Spark can
    push into the parquet scan and use for partition pruning.
    """
    if grain == "day":
        start, end = day, day + dt.timedelta(days=1)
    elif grain == "week":
        start = day - dt.timedelta(days=day.weekday())
        end = start + dt.timedelta(days=7)
    elif grain == "month":
        start = day.replace(day=1)
        end = (start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1))
    elif grain == "year":
        start = day.replace(month=1, day=1)
        end = start.replace(year=start.year + 1)
    else:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    utc = dt.timezone.utc
    return (
        dt.datetime(start.year, start.month, start.day, tzinfo=utc),
        dt.datetime(end.year, end.month, end.day, tzinfo=utc),
    )


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def yesterday(today: dt.date | str) -> dt.date:
    return as_date(today) - dt.timedelta(days=1)
