"""Reporting periods: which days a run covers and which period each day is in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import as_date, check_grain, day_in_range, period_calendar


def period_bounds(grain: str, as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the last complete week or month before ``as_of``.

    WEEK is the Monday-to-Sunday week before the one holding ``as_of``; MONTH
    is the calendar month before the one holding it.  The date is always an
    argument, never the wall clock, so a late rerun reports the same period.
    """
    day = as_date(as_of)
    if check_grain(grain) == "WEEK":
        start = day - dt.timedelta(days=day.weekday() + 7)
        return start, start + dt.timedelta(days=6)
    end = day.replace(day=1) - dt.timedelta(days=1)
    return end.replace(day=1), end


def period_slice(calendar_days: DataFrame, grain: str, as_of: str | dt.date) -> DataFrame:
    """One row: period_id, period_start_day, period_end_day of the period before ``as_of``.

    The id and bounds come from the calendar row of the period's first day.
    """
    start, _ = period_bounds(grain, as_of)
    cal = period_calendar(calendar_days, grain)
    return cal.where(F.col("day_date") == F.lit(start)).select(
        "period_id", "period_start_day", "period_end_day"
    )


def rows_in_period(df: DataFrame, day_col: str, grain: str, as_of: str | dt.date) -> DataFrame:
    """Rows of ``df`` whose day lies in the week or month before ``as_of`` (both ends included)."""
    start, end = period_bounds(grain, as_of)
    return df.where(day_in_range(day_col, start, end))


def attach_period(
    visibility: DataFrame, calendar: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Visibility rows in the inclusive range with the period of their day.

    ``calendar`` is a day-to-period map (see ``period_calendar``).  Days missing
    from it are dropped; repeated rows stay repeated.  The map is a bounded
    day dimension and is broadcast, so the visibility side is never shuffled.
    """
    cal = F.broadcast(calendar.where(day_in_range("day_date", start, end)))
    rows = visibility.where(day_in_range("day_date", start, end))
    return rows.join(cal, "day_date").select(
        "article_id", "day_date", "loaded_at", "period_id", "period_start_day", "period_end_day"
    )
