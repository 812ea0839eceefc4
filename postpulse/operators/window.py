"""Trailing time windows over posts.

A trailing window ends at an arbitrary clock ``as_of`` rather than on a
calendar boundary, so it is a filter, not a Spark ``window()``. The filter is
written on the raw ``timestamp`` column so Catalyst pushes it into the Parquet
scan; when the input carries the ``post_date`` partition column a matching
date predicate prunes whole partitions as well.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.schemas import POST_COLUMNS
from postpulse.session import DEFAULT_AS_OF, window_bounds


def since(df: DataFrame, column: str, start: datetime, end: datetime | None = None) -> DataFrame:
    """Rows with ``start <= column`` and, when ``end`` is given, ``column < end``.

    Null times never qualify.
    """
    cond: Column = F.col(column) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end))
    if column == "timestamp" and "post_date" in df.columns:
        date_cond = F.col("post_date") >= F.lit(start.date())
        if end is not None:
            date_cond = date_cond & (F.col("post_date") <= F.lit(end.date()))
        cond = date_cond & cond
    return df.where(cond)


def trailing_window(
    posts: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    window_hours: float = 3,
    until: datetime | str | None = None,
) -> DataFrame:
    """Posts with ``as_of - window_hours <= timestamp`` (and ``< until`` when given)."""
    start, end = window_bounds(as_of, window_hours, until)
    return since(posts, "timestamp", start, end)


def recent_posts(
    posts: DataFrame,
    as_of: datetime | str = DEFAULT_AS_OF,
    hours: float = 1,
    until: datetime | str | None = None,
) -> DataFrame:
    """All stored posts made within the last ``hours`` before ``as_of``, all columns."""
    return trailing_window(posts, as_of, hours, until).select(*POST_COLUMNS)
