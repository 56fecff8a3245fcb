"""Time expressions over epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column, independent of the session time zone."""
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(col / F.lit(86400)).cast("int"))
