"""Time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two timestamp columns, truncating each to whole seconds first."""
    return expr(f"unix_seconds({end}) - unix_seconds({start})")


def hour_floor(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = f"unix_seconds({column})"
    return expr(f"timestamp_seconds({seconds} - pmod({seconds}, {SECONDS_PER_HOUR}))")


def local_date(column: str, zone: str) -> Column:
    """Convert a timestamp to its local date in ``zone``."""
    seconds = unix_seconds(from_utc_timestamp(column, zone))
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))
