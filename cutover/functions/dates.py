"""Week, sprint and duration helpers for ``timestamp_ntz`` values in UTC.

None of these functions depends on the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SPRINT_DAYS = 14
FIRST_SPRINT = date(2025, 1, 6)


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def days(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return F.make_dt_interval(F.lit(n_days))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to a later ``end``."""
    return (end - start).cast("bigint")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")


def sprint_start(timestamp: Column, first_sprint: date = FIRST_SPRINT) -> Column:
    """Return the first day of the timestamp's sprint, even for dates before ``first_sprint``."""
    day = timestamp.cast("date")
    return F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(first_sprint)), F.lit(SPRINT_DAYS))
    )
