"""Date expressions that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year isn't four digits or the month is invalid."""
    return when(
        year.between(1000, 9999) & month.between(1, 12), make_date(year, month, lit(1))
    )


def utc_year(instant: Column) -> Column:
    epoch_day = floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    return F.year(date_from_unix_date(epoch_day))


def in_utc_year(instant: Column, year: int) -> Column:
    """Express ``utc_year(instant) == year`` as a range predicate that can be pushed down to the Parquet scan."""
    start, end = (
        expr(f"make_timestamp({boundary_year}, 1, 1, 0, 0, 0, 'UTC')")
        for boundary_year in (year, year + 1)
    )
    return (instant >= start) & (instant < end)
