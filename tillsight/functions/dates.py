"""Date and time expressions for wall-clock timestamps (``timestamp_ntz``).

``date_trunc`` and ``unix_timestamp`` are avoided on purpose: they convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    floor,
    lit,
    lpad,
    make_dt_interval,
    minute,
    month,
    second,
    sequence,
    transform,
    trunc,
    unix_date,
    weekday,
    year,
)

from tillsight.functions import ColumnOrName, as_column

HOURS_PER_DAY = 24
FIRST_HOLIDAY_MONTH = 10


def day_of(time: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time).cast("date")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return trunc(time, "month")


def month_label(time: ColumnOrName) -> Column:
    """Format the month and year in English, e.g. ``Mar 2024``."""
    return date_format(month_start(time), "MMM yyyy")


def month_number(time: ColumnOrName) -> Column:
    """Return a sequential month index that is continuous across years."""
    return year(time) * 12 + month(time) - 1


def month_sequence(first_month: ColumnOrName, last_month: ColumnOrName) -> Column:
    """Return an array of month start dates from ``first_month`` to ``last_month``, inclusive."""
    offsets = sequence(lit(0), month_number(last_month) - month_number(first_month))
    return transform(offsets, lambda offset: add_months(first_month, offset))


def hour_of_day(time: ColumnOrName) -> Column:
    """Extract the hour, from 0 to 23."""
    return F.hour(time)


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour as four digits, e.g. 8 becomes ``0800``. Nulls are preserved."""
    return concat(lpad(as_column(hour).cast("string"), 2, "0"), lit("00"))


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(lit(0), F.hour(time))


def start_of_day(day: dt.date | Column) -> Column:
    """Convert a date to a ``timestamp_ntz`` at midnight."""
    return lit(day).cast("timestamp_ntz")


def time_slot(time: ColumnOrName, duration: dt.timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window. ``duration`` is truncated to whole seconds."""
    epoch_hours = unix_date(day_of(time)).cast("bigint") * HOURS_PER_DAY + F.hour(time)
    epoch_seconds = (epoch_hours * 60 + minute(time)) * 60 + second(time)
    return floor(epoch_seconds / int(duration.total_seconds()))


def is_weekend(time: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday(time) >= 5


def is_holiday_season(time: ColumnOrName) -> Column:
    """Return true for October through December."""
    return month(time) >= FIRST_HOLIDAY_MONTH
