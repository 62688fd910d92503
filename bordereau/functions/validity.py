"""Bitemporal predicates for segments.

`start_timestamp` and `end_timestamp` define valid time (when coverage applies). `created_timestamp` or
`issued_timestamp`, and `replaced_timestamp`, define transaction time (when the record was current). Each
predicate compares raw columns with literals to allow predicate pushdown. A null timestamp fails any comparison.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr


def in_period(column: str, start: int, end: int) -> Column:
    """Check whether `start <= column < end`."""
    return (col(column) >= start) & (col(column) < end)


def covers(timestamp: int) -> Column:
    """Check whether coverage has started and not yet ended at `timestamp`."""
    return (col("start_timestamp") <= timestamp) & (col("end_timestamp") > timestamp)


def overlaps_period(start: int, end: int) -> Column:
    """Check whether the row's period overlaps `[start, end]`, with all bounds inclusive."""
    return (col("start_timestamp") <= end) & (col("end_timestamp") >= start)


def is_current() -> Column:
    """Check that the row has not been superseded."""
    return expr("replaced_timestamp IS NULL")


def is_current_at(timestamp: int) -> Column:
    """Check that the row had not been superseded as of `timestamp`."""
    return is_current() | (col("replaced_timestamp") > timestamp)


def is_issued() -> Column:
    """Check whether the row is issued, rather than a quote or a draft."""
    return expr("issued_timestamp IS NOT NULL")


def is_issued_and_current() -> Column:
    """Check whether the row is issued and still current."""
    return is_issued() & is_current()


def is_issued_and_current_at(timestamp: int) -> Column:
    """Check whether the row was issued before `timestamp` and still current then, ignoring later changes."""
    return (col("issued_timestamp") < timestamp) & is_current_at(timestamp)
