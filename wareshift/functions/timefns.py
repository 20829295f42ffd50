"""Minute arithmetic on zone-free timestamps.

Shift times are kept to the minute: a clock reading is rounded to the nearest
minute, 30 seconds and more rounding up.  Intervals are handled as whole
minutes since 1970-01-01 (bigint), which keeps comparisons and binning exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def minute_of(ts) -> Column:
    """Whole minutes since the epoch, rounded half up (30 s rounds up).

    Built from the timestamp's own date and clock fields, so the session time
    zone (and its daylight-saving changes) never enters the arithmetic.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    up = F.when(seconds >= 30, F.lit(1)).otherwise(F.lit(0))
    return (days * 1440 + F.hour(ts) * 60 + F.minute(ts) + up).cast("bigint")


def ts_of_minute(minutes) -> Column:
    """The zone-free timestamp of a minute number."""
    return F.timestamp_add("MINUTE", _col(minutes), _epoch())


def rounded_minute_ts(ts) -> Column:
    return ts_of_minute(minute_of(ts))


def minutes_between(start_minute, end_minute) -> Column:
    return (_col(end_minute) - _col(start_minute)).cast("bigint")


def fmt_ts(ts) -> Column:
    """Text form used in row keys: ``yyyy-MM-dd HH:mm:ss`` (fraction dropped, no time zone)."""
    return F.substring(_col(ts).cast("timestamp_ntz").cast("string"), 1, 19)


def date_of_batch(batch_id) -> Column:
    """A load batch id is its load date written ``yyyymmdd``."""
    return F.try_to_date(_col(batch_id).cast("string"), "yyyyMMdd")
