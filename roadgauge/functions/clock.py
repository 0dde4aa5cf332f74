"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert to the session time zone, which shifts or drops hours
around daylight-saving transitions. These expressions avoid time zone conversion entirely.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadgauge.functions.columns import ColumnOrName, as_column

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
SATURDAY = 5


def to_epoch_day(ts: ColumnOrName) -> Column:
    """Convert a date or timestamp to days since 1970-01-01."""
    return F.unix_date(as_column(ts).cast("date"))


def to_epoch_hour(ts: ColumnOrName) -> Column:
    """Return whole hours since 1970-01-01 00:00; consecutive wall-clock hours differ by one."""
    return to_epoch_day(ts).cast("long") * HOURS_PER_DAY + F.hour(ts)


def from_epoch_hour(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour (see :func:`to_epoch_hour`) to its start timestamp."""
    return add_hours(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), as_column(epoch_hour)
    )


def add_hours(ts: ColumnOrName, hours: Column | int) -> Column:
    """Add a whole number of hours to a date or timestamp."""
    return as_column(ts).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR") * hours


def truncate_to_hour(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(as_column(ts).cast("date"), F.hour(ts))


def is_valid_hour(hour: ColumnOrName) -> Column:
    """Return true for hours 0 to 23 and false otherwise, including for null."""
    return F.coalesce(as_column(hour).between(0, HOURS_PER_DAY - 1), F.lit(False))


def is_weekend(ts: ColumnOrName) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(ts) >= SATURDAY


def calendar_columns(ts: ColumnOrName) -> dict[str, Column]:
    """Return hour, weekday (Monday is 0) and month columns, named as in the readings schema."""
    return {
        "hour_of_day": F.hour(ts),
        "day_of_week": F.weekday(ts),
        "month_of_year": F.month(ts),
    }
