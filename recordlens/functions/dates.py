"""Date expressions for loosely written registry dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_DATE = r"^\d{4}-\d{2}-\d{2}\z"
YEAR_MONTH = r"^\d{4}-\d{2}\z"
YEAR_ONLY = r"^\d{4}\z"


def parse_loose_date(c: Column) -> Column:
    """A date from ``yyyy-MM-dd``, ``yyyy-MM`` (first of the month) or ``yyyy``
    (1 January), ignoring surrounding spaces; NULL for anything else,
    including impossible days and placeholder tokens."""
    s = F.trim(c)
    return (
        F.when(s.rlike(FULL_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(YEAR_MONTH), F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))
        .when(s.rlike(YEAR_ONLY), F.try_to_date(F.concat(s, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def parse_iso_date(c: Column) -> Column:
    """A date from exactly ``yyyy-MM-dd`` naming a real day, else NULL."""
    return F.when(c.rlike(FULL_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def months_between_dates(end: Column, start: Column) -> Column:
    """Signed fractional months from ``start`` to ``end``.

    12 x year difference + month difference + day difference / 31, and a whole
    number when both days are equal or both are month ends.  Not rounded.
    """
    return F.months_between(end, start, False)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(ts), "month")
