"""Calendar helpers on timestamps without zone.

All differences are computed on ``timestamp_ntz`` values, so no session time
zone or daylight-saving change can alter a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_days(later: Column, earlier: Column) -> Column:
    """Whole elapsed 24-hour periods of ``later - earlier``, truncated toward zero."""
    return F.extract(F.lit("DAY"), later - earlier)


def elapsed_seconds(later: Column, earlier: Column) -> Column:
    """Exact elapsed seconds of ``later - earlier`` as ``decimal(38,6)``."""
    span = later - earlier
    whole = (F.extract(F.lit("DAY"), span).cast("long") * 86400
             + F.extract(F.lit("HOUR"), span).cast("long") * 3600
             + F.extract(F.lit("MINUTE"), span).cast("long") * 60)
    return whole.cast("decimal(38,6)") + F.extract(F.lit("SECOND"), span).cast("decimal(38,6)")


def micros(ts: Column) -> Column:
    """Microseconds since the start of 1970, on the timestamp's own clock."""
    return (elapsed_seconds(ts, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")) * 1_000_000).cast("long")


def month_start(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def week_start(ts: Column) -> Column:
    """The Monday that starts the week, as a date."""
    return F.trunc(ts.cast("date"), "week")


def day_of(ts: Column) -> Column:
    return ts.cast("date")


def month_offset(later_month: Column, earlier_month: Column) -> Column:
    """Whole calendar months between two month-start dates (31 Jan to 1 Feb is 1)."""
    return ((F.year(later_month) - F.year(earlier_month)) * 12
            + (F.month(later_month) - F.month(earlier_month))).cast("int")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour, still without zone: the time minus its
    minutes and seconds, so no zone conversion is involved."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.second(ts).cast("decimal(8,6)"))
