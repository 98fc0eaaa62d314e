"""Lenient, row-by-row parsing of the service's date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally 'T' or one space and HH:mm:ss[.fraction],
# then optionally 'Z' or an offset +HH:MM / -HH:MM; outer white space allowed.
_AD_DATE = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\s*$"
)


def parse_ad_timestamp(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` written in ``text``; null for anything unreadable.

    Each value is parsed on its own, so one row's format never affects another.
    An offset is dropped, not applied; impossible dates such as month 13 give null.
    """
    day = F.regexp_extract(text, _AD_DATE, 1)
    clock = F.regexp_extract(text, _AD_DATE, 2)
    stamp = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00:00")).otherwise(clock))
    return F.when(text.rlike(_AD_DATE), stamp.try_cast("timestamp_ntz"))


def parse_run_stamp(stamp: Column) -> Column:
    """``yyyyMMdd_HHmmss`` run stamp as a zone-less timestamp; null when it is not one."""
    ok = stamp.rlike(r"^[0-9]{8}_[0-9]{6}$")
    text = F.concat(
        F.substring(stamp, 1, 4), F.lit("-"), F.substring(stamp, 5, 2), F.lit("-"), F.substring(stamp, 7, 2), F.lit(" "),
        F.substring(stamp, 10, 2), F.lit(":"), F.substring(stamp, 12, 2), F.lit(":"), F.substring(stamp, 14, 2),
    )
    return F.when(ok, text.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` by the wall clock, whatever the session time zone."""
    return (end - start).cast("interval second").cast("decimal(38,6)").cast("double")
