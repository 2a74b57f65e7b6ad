"""Date arithmetic. All functions operate on dates, so results do not depend on the session time zone."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, Period


def month_start(day: Column | str) -> Column:
    """Truncate `day` to the first day of its month."""
    return F.trunc(day, "month")


def months_apart(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def within(day: str, period: Period) -> Column:
    """Check whether the date column is in `period`, using a range filter that supports Parquet predicate pushdown."""
    return F.col(day).between(period.start, period.end)


def days_of(period: Period) -> Column:
    """Return an array of all dates in `period`."""
    offsets = F.sequence(F.lit(0), F.lit((period.end - period.start).days))
    return F.transform(offsets, lambda offset: F.date_add(F.lit(period.start), offset))


def months_of(period: Period) -> Column:
    """Return an array with the start date of each month that overlaps `period`."""
    return F.lit([month.start for month in period.months()])


def overlap_days_in_month(start: str, end: str, month: str) -> Column:
    """Count the days from `start` (inclusive) to `end` (exclusive) that fall in the month starting on `month`.

    A null `start` or `end` leaves that side unbounded.
    """
    days = F.datediff(F.least(end, F.add_months(month, 1)), F.greatest(start, month))
    return F.when(F.col(month).isNotNull(), F.greatest(days, F.lit(0)))


def file_month(file_name: Column | str = "source_file") -> Column:
    """Parse the first `_YYYY_MM` in a file name as a month start date; null if missing or invalid."""
    # Spark accepts year 0, which is not a valid calendar year, so the pattern captures nothing for it.
    year_month = F.regexp_extract(file_name, r"_(?:0000_\d\d|(\d{4}_\d\d))", 1)
    return F.replace(year_month, F.lit("_"), F.lit("-")).try_cast("date")


@cache
def feed_month(feed: str) -> Column:
    """Return `file_month` for a feed's rows. Standard file names use a map lookup to avoid a per-row regex match."""
    months = [month.start for month in CALENDAR.months()]
    month_by_file = F.map_from_arrays(
        F.lit([f"{feed}_{month:%Y_%m}.csv" for month in months]), F.lit(months)
    )
    return F.coalesce(F.try_element_at(month_by_file, "source_file"), file_month())
