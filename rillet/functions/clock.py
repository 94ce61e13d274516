"""Ingest clock.

Time is an input: a job takes the clock as a parameter, defaulting to the
query's current time, so a run can be replayed with the same stamps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_column(clock: dt.datetime | int | Column | None = None) -> Column:
    """Epoch milliseconds of ``clock``: a datetime, epoch millis, a column, or now."""
    if clock is None:
        return F.unix_millis(F.current_timestamp())
    if isinstance(clock, Column):
        return F.unix_millis(clock)
    if isinstance(clock, dt.datetime):
        if clock.tzinfo is None:
            clock = clock.replace(tzinfo=dt.timezone.utc)
        return F.lit(int(clock.timestamp() * 1000)).cast("long")
    return F.lit(int(clock)).cast("long")
