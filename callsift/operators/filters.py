"""Row selections on a reporting view by call date or ISO week.

Every predicate is written so that it reaches the Parquet scan: date ranges become
``PushedFilters`` (and partition filters on a table partitioned by ``date_appel``);
the text week comparison is translated into an equivalent list of week numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.functions import typing as ty

MAX_ISO_WEEK = 53


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range_predicate(start, end, column: str = "date_appel") -> Column:
    """Inclusive range on the call date; NULL dates and reversed bounds match nothing."""
    return F.col(column).between(F.lit(_as_date(start)), F.lit(_as_date(end)))


def filter_date_range(view: DataFrame, start, end, column: str = "date_appel") -> DataFrame:
    return view.where(date_range_predicate(start, end, column))


def filter_day(view: DataFrame, day, column: str = "date_appel") -> DataFrame:
    return view.where(F.col(column) == F.lit(_as_date(day)))


def filter_week_range(view: DataFrame, start_week: int, end_week: int, column: str = "semaine") -> DataFrame:
    """ISO week number in an inclusive numeric range, whatever the year."""
    return view.where(F.col(column).between(int(start_week), int(end_week)))


def filter_week(view: DataFrame, week: int, column: str = "semaine") -> DataFrame:
    return view.where(F.col(column) == int(week))


def text_week_numbers(start_week: str, end_week: str) -> list[int]:
    """Week numbers 1-53 whose decimal text lies between the bounds in code-point order."""
    lo, hi = str(start_week), str(end_week)
    return [w for w in range(1, MAX_ISO_WEEK + 1) if lo <= str(w) <= hi]


def text_week_predicate(start_week: str, end_week: str, column: str = "semaine") -> Column:
    """Week number compared as text, as a week route that pastes its bounds into SQL does.

    '1'-'3' also selects weeks 10-29, '36'-'40' also selects week 4, and '9'-'12'
    selects nothing. The exact text comparison is kept, and the equivalent list of
    valid week numbers is added in front so that Parquet can skip row groups.
    """
    c = F.col(column)
    lo, hi = str(start_week), str(end_week)
    exact = c.cast("string").between(F.lit(lo), F.lit(hi))
    weeks = text_week_numbers(lo, hi)
    outside = (c < 1) | (c > MAX_ISO_WEEK)
    prefilter = (c.isin(*weeks) | outside) if weeks else outside
    return prefilter & exact


def filter_week_range_text(view: DataFrame, start_week: str, end_week: str, column: str = "semaine") -> DataFrame:
    return view.where(text_week_predicate(start_week, end_week, column))


def iso_week_dates(iso_year: int, start_week: int, end_week: int) -> tuple[dt.date, dt.date] | None:
    """First and last calendar day of an ISO week range within one ISO year."""
    last_week = dt.date(int(iso_year), 12, 28).isocalendar()[1]
    lo, hi = max(int(start_week), 1), min(int(end_week), last_week)
    if lo > hi:
        return None
    return dt.date.fromisocalendar(int(iso_year), lo, 1), dt.date.fromisocalendar(int(iso_year), hi, 7)


def filter_week_range_in_year(
    view: DataFrame, iso_year: int, start_week: int, end_week: int,
    date_column: str = "date_appel", week_column: str = "semaine",
) -> DataFrame:
    """ISO week range within one ISO week-based year (2024-12-30 is week 1 of 2025).

    An ISO year is a calendar date range, so the exact predicate is preceded by that date
    range, which prunes partitions and row groups. Weeks are those of ``week_column``, also
    where they disagree with the date.
    """
    exact = (ty.iso_year(date_column) == int(iso_year)) & F.col(week_column).between(int(start_week), int(end_week))
    bounds = iso_week_dates(iso_year, 1, MAX_ISO_WEEK)
    return view.where(F.col(date_column).between(F.lit(bounds[0]), F.lit(bounds[1])) & exact)
