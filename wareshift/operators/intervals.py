"""Binned interval join: pairs of closed minute intervals that meet.

Spark has no range join, and joining on the key alone compares every pair
within a key (quadratic in a busy warehouse's history).  Intervals here are
short and bounded (a valid shift lasts at most a day, padded by at most the
rest period), so each interval is exploded into the fixed-width bins it
touches and the join runs on ``(key, bin)``.  Two intervals that meet share
the bin of ``greatest(lo_a, lo_b)``; keeping the pair only in that bin makes
every pair appear once without a ``distinct``.  The result is exact for any
interval length; the cost per interval is its length in bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MINUTES = 1440


def _explode_bins(df: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    first = F.floor(F.col(lo) / F.lit(width))
    last = F.floor(F.col(hi) / F.lit(width))
    return (df.where(F.col(lo) <= F.col(hi))
              .withColumn("_bin", F.explode(F.sequence(first, last))))


def meeting_pairs(left: DataFrame, right: DataFrame, keys: list[str],
                  left_span: tuple[str, str], right_span: tuple[str, str],
                  bin_minutes: int = DAY_MINUTES) -> DataFrame:
    """Rows of ``left`` joined to rows of ``right`` with equal ``keys`` whose
    closed intervals ``[lo, hi]`` meet (``l.lo <= r.hi and r.lo <= l.hi``).

    Apart from ``keys`` the two sides must use distinct column names.
    """
    llo, lhi = left_span
    rlo, rhi = right_span
    lb = _explode_bins(left, llo, lhi, bin_minutes)
    rb = _explode_bins(right, rlo, rhi, bin_minutes)
    joined = lb.join(rb, on=keys + ["_bin"], how="inner")
    meets = (F.col(llo) <= F.col(rhi)) & (F.col(rlo) <= F.col(lhi))
    owner = F.floor(F.greatest(F.col(llo), F.col(rlo)) / F.lit(bin_minutes)) == F.col("_bin")
    return joined.where(meets & owner).drop("_bin")
