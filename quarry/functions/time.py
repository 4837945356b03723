"""Parsing of the minute stamps that tills and search logs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minute stamp layout used by the till and search logs: day_month_year_hour_minute.
MINUTE_STAMP_FORMAT = "dd_MM_yyyy_HH_mm"
MINUTE_STAMP_SHAPE = r"\A[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}\z"


def parse_minute_stamp(stamp: Column) -> Column:
    """``dd_MM_yyyy_HH_mm`` text to a TIMESTAMP_NTZ, null unless it names a real minute.

    The text must have exactly two-digit day, month, hour and minute and a
    four-digit year; the fields must form a real calendar minute, which rules
    out 31 February, hour 25 and similar.  No time zone is involved.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(stamp, pos, n).cast("int")

    built = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2),
                                     F.lit(0))
    return F.when(stamp.rlike(MINUTE_STAMP_SHAPE), built)


def parse_second_stamp(stamp: Column) -> Column:
    """``dd_MM_yyyy_HH_mm_ss`` text to a TIMESTAMP_NTZ, null unless it names a real second."""
    second = F.when(stamp.rlike(r"\A.{16}_[0-5][0-9]\z"), F.substring(stamp, 18, 2).cast("int"))
    return parse_minute_stamp(F.substring(stamp, 1, 16)) + F.make_dt_interval(secs=second)


def half_hour(ts: Column) -> Column:
    """0 for minutes 0-29 of an hour, 1 for minutes 30-59."""
    return F.when(F.minute(ts) >= 30, F.lit(1)).otherwise(F.lit(0))
