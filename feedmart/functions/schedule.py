"""Date arithmetic for the load schedule, so jobs do not have to enumerate calendar dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays on which comics are due. The load runs at midnight on these days.
RUN_DAYS = ("Mon", "Wed", "Fri")


def next_run_after(day: Column) -> Column:
    """Return the first run day strictly after ``day``."""
    return F.least(*(F.next_day(day, weekday) for weekday in RUN_DAYS))


def is_run_day(day: Column) -> Column:
    """Return whether the load is scheduled to run on ``day``."""
    return F.dayname(day).isin(*RUN_DAYS)


def run_days_between(start: Column, end: Column) -> Column:
    """Count the run days from ``start`` to ``end`` inclusive; 0 if ``end`` is earlier."""
    day_before = F.date_sub(start, 1)
    week_counts = (
        F.floor(F.datediff(end, F.next_day(day_before, weekday)) / 7)
        for weekday in RUN_DAYS
    )
    return sum(F.greatest(full_weeks + 1, F.lit(0)) for full_weeks in week_counts).cast(
        "int"
    )
