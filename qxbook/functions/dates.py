"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def iso_date(day: Column | str) -> Column:
    """Format a date as a ``YYYY-MM-DD`` string."""
    return F.date_format(day, "yyyy-MM-dd")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_number(day: Column | str) -> Column:
    """Return a date's sequential month index; subtracting two indexes gives calendar months."""
    return F.year(day) * 12 + F.month(day) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )
