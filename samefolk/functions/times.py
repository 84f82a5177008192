"""Expressions over ``timestamp_ntz`` columns that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc

_EPOCH = "timestamp_ntz '1970-01-01'"


def before(column: str, cutoff: str) -> Column:
    """Check whether the timestamp is earlier than ``cutoff``, an ISO date or timestamp."""
    return col(column) < lit(cutoff).cast("timestamp_ntz")


def truncate_to_month(column: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(col(column).cast("date"), "month")


def to_microseconds(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    epoch_seconds = f"cast({column} - {_EPOCH} AS decimal(24, 6))"
    return expr(f"bigint({epoch_seconds} * 1000000)")


def from_microseconds(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_microseconds``."""
    return expr(_EPOCH) + epoch_micros * expr("INTERVAL '0.000001' SECOND")
