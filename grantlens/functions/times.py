"""Timestamps that compare correctly whatever the session time zone.

Delivered tables may hold time-zone-free timestamps (``timestamp_ntz``) or
instants (``timestamp``). Cut-offs are built in the column's own type and read
as UTC, so no comparison ever depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_ntz(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.TimestampNTZType)


def cutoff_like(df: DataFrame, column: str, moment: datetime) -> Column:
    """``moment`` (a UTC wall-clock time) as a literal of ``column``'s timestamp type."""
    text = moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    if is_ntz(df, column):
        return F.lit(text).cast("timestamp_ntz")
    return F.make_timestamp(
        F.lit(moment.year), F.lit(moment.month), F.lit(moment.day), F.lit(moment.hour),
        F.lit(moment.minute), F.lit(moment.second + moment.microsecond / 1e6), F.lit("UTC"))


def midnight_like(df: DataFrame, column: str, year: Column, month: int, day: int) -> Column:
    """Midnight UTC of a computed date, in ``column``'s timestamp type."""
    parts = [year, F.lit(month), F.lit(day), F.lit(0), F.lit(0), F.lit(0)]
    if is_ntz(df, column):
        return F.make_timestamp_ntz(*parts)
    return F.make_timestamp(*parts, F.lit("UTC"))


def utc_instant(df: DataFrame, column: str) -> Column:
    """``column`` as an instant (``timestamp``); a time-zone-free value is read as UTC."""
    c = F.col(column)
    if not is_ntz(df, column):
        return c
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def hour_start(df: DataFrame, column: str) -> Column | None:
    """Start of the hour of a time-zone-free ``column`` (same type); None for instants."""
    c = F.col(column)
    if not is_ntz(df, column):
        return None
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))
