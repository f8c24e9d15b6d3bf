"""Timestamp parsing and calendar periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted export formats for payment dates, tried in this order.
ACTION_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd.MM.yyyy HH:mm")


def parse_timestamp(c: str | Column, formats: Sequence[str] = ACTION_DATE_FORMATS) -> Column:
    """First format that parses the whole text; anything else is null.

    Wall-clock time: an hour that the session's time zone skips in spring is kept as written.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        *[F.when(F.try_to_timestamp(col, F.lit(f)).isNotNull(), F.to_timestamp_ntz(col, F.lit(f))) for f in formats]
    )


def week_start(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def months_between_periods(later: Column, earlier: Column) -> Column:
    """12 x year difference + month difference, ignoring the day."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
