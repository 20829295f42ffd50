"""Strict date parsing and completed-years age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exact_ymd(c) -> Column:
    """Text written exactly as ``yyyy.MM.dd`` and naming a real calendar date."""
    c = _col(c)
    return c.rlike(YMD_PATTERN) & F.try_to_date(c, "yyyy.MM.dd").isNotNull()


def parse_ymd(c) -> Column:
    """The date of ``yyyy.MM.dd`` text, NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(YMD_PATTERN), F.try_to_date(c, "yyyy.MM.dd"))


def age_years(birth, as_of) -> Column:
    """Completed years between two dates.

    The year difference, less one when ``as_of`` moved back that many years
    falls before the birth date.  ``add_months`` clamps Feb 29 to Feb 28, so a
    Feb 29 birthday completes a year on Mar 1 of a common year.
    """
    birth, as_of = _col(birth), _col(as_of)
    years = F.year(as_of) - F.year(birth)
    return F.when(F.add_months(as_of, -12 * years) < birth, years - 1).otherwise(years).cast("int")
