"""Trading calendar functions and ``TIMESTAMP_NTZ`` arithmetic.

Spark's epoch functions interpret these timestamps in the session time zone. The functions here
measure from a fixed origin instead, so their results are the same in every session.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from galebook.functions.parsing import as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)
SIX_HOURS = timedelta(hours=6)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Midnight on a Monday, before any parseable timestamp.
ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(span: timedelta) -> Column:
    """Convert ``span`` to an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL {span // MICROSECOND} MICROSECONDS")


def trading_block(time: Column | str) -> Column:
    """Return the four-hour EFA block (1 to 6) of a timestamp. Block 1 starts at 23:00."""
    return ((F.hour(time) + 1) % 24 / 4 + 1).cast("int")


def trading_day(time: Column | str) -> Column:
    """Return the date of the trading day, which starts at 23:00 on the previous calendar day."""
    return F.to_date(as_column(time) + interval(HOUR))


def day_key(time: Column | str) -> Column:
    """Return the date as a ``yyyy-MM-dd`` string."""
    return F.to_date(time).cast("string")


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(F.to_date(time), "week")


def iso_year(time: Column | str) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(time))


def period_index(
    time: Column | str, span: timedelta, shift: timedelta = timedelta(0)
) -> Column:
    """Return the index of the period containing ``time + shift``, counting periods of ``span`` from the origin."""
    return F.call_function(
        "div", as_column(time) - F.expr(ORIGIN) + interval(shift), interval(span)
    )


def seconds_since_origin(time: Column | str) -> Column:
    """Return the number of whole seconds since the origin."""
    return period_index(time, SECOND)


def clock_micros(time: Column | str) -> Column:
    """Return the number of microseconds since the origin."""
    return period_index(time, MICROSECOND)


def ceil_period_index(time: Column | str, span: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``time``."""
    return period_index(time, span, shift=span - MICROSECOND)


def period_start(index: Column | str, span: timedelta) -> Column:
    """Return the start timestamp of the period at ``index``."""
    return F.expr(ORIGIN) + as_column(index) * interval(span)


def half_hour_start(time: Column | str) -> Column:
    """Round ``time`` down to a half-hour boundary."""
    return period_start(period_index(time, HALF_HOUR), HALF_HOUR)


def on_half_hour(time: Column | str) -> Column:
    """Return whether ``time`` falls exactly on a half-hour boundary."""
    return clock_micros(time) % (HALF_HOUR // MICROSECOND) == 0
