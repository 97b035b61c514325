"""Helpers for timestamps without a time zone (``timestamp_ntz``), which all datasets use."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of ``count`` 24-hour days."""
    return F.make_dt_interval(F.lit(count))


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC. A cast would use the session time zone."""
    epoch = timestamp_literal(datetime(1970, 1, 1))
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
