"""Calendar-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def previous_day(day: Column | str) -> Column:
    """The calendar day before an ISO date (text or ``date``)."""
    c = F.col(day) if isinstance(day, str) else day
    return F.date_sub(F.to_date(c), 1)
