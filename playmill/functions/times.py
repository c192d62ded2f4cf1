"""Arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when

# Largest offset from the Unix epoch that fits in a nanosecond timestamp. Larger values are not valid
# epoch seconds; they are usually milliseconds.
MAX_EPOCH_SECONDS = 9_223_372_036


def instant(moment: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal; a naive ``moment`` is assumed to be in UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if out of range."""
    valid_seconds = when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds
    )
    return instant(datetime(1970, 1, 1)) + valid_seconds * lit(timedelta(seconds=1))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the tumbling window of size ``width`` that contains ``timestamp``."""
    return call_function("div", timestamp - instant(datetime.min), lit(width))
