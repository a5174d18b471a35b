"""Time bucketing by decade, UTC day and UTC hour, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def decade_of(year_col: str) -> Column:
    """Return the first year of the decade."""
    return col(year_col) - pmod(year_col, lit(10))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(timestamp_col)
    return timestamp_seconds(
        epoch_seconds - pmod(epoch_seconds, lit(_SECONDS_PER_HOUR))
    )
