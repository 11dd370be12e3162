"""Calendar arithmetic on local dates, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month; null unless the year is 1-9999 and the month is 1-12."""
    is_valid = year.between(1, 9999) & month.between(1, 12)
    return F.make_date(F.when(is_valid, year), month, F.lit(1))


def truncate_to_month(timestamp: Column) -> Column:
    """Truncate a date or local timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_number(date: Column | str) -> Column:
    """Convert a date to a month index in which consecutive months differ by 1."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a `month_number` index to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"),
        F.pmod(month_index, F.lit(12)) + 1,
        F.lit(1),
    )


def weekly_window_starts(timestamp: Column, weeks: int) -> Column:
    """Return the starting Monday of each `weeks`-week sliding window containing the timestamp."""
    monday = F.trunc(timestamp.cast("date"), "week")
    return F.array(*[F.date_sub(monday, 7 * offset) for offset in range(weeks)])
