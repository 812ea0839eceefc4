"""Trend and keyword analysis jobs over a folder of tables.

Every job reads ``posts`` with its declared schema; the trailing-window
filter reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import keywords as kw
from postpulse.operators import panes, reports
from postpulse.operators import trends as tr
from postpulse.operators.window import recent_posts as recent, trailing_window
from postpulse.session import DEFAULT_AS_OF, materialize, new_work_dir, use_utc
from postpulse.sources.tables import path_exists, read_table

REPLAY_AS_OF = datetime(2026, 3, 8, tzinfo=timezone.utc)


def _window(spark, tables_dir, as_of, window_hours, until):
    use_utc(spark)
    return trailing_window(read_table(spark, tables_dir, "posts"), as_of, window_hours, until)


def trends(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    window_hours: float = 3,
    min_mentions: int = 5,
    until=None,
) -> DataFrame:
    """Score and classify every title mentioned at least ``min_mentions`` times in the window."""
    return tr.detect_trends(_window(spark, tables_dir, as_of, window_hours, until), min_mentions)


def keywords(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    window_hours: float = 3,
    until=None,
    limit: int = kw.KEYWORD_LIMIT,
) -> DataFrame:
    """Top title words of the window by frequency, with the summed score of their posts."""
    return kw.extract_keywords(_window(spark, tables_dir, as_of, window_hours, until), limit)


def replay_trends(
    spark: SparkSession,
    tables_dir: str,
    as_of=REPLAY_AS_OF,
    window_hours: float = 3,
    min_mentions: int = 5,
) -> DataFrame:
    """Trends as they stood at ``as_of``: later posts never count."""
    return trends(spark, tables_dir, as_of, window_hours, min_mentions, until=as_of)


def topic_summary(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window_hours: float = 3, until=None):
    """Per-title engagement summary of the window before any support filter."""
    return tr.summarize_topics(_window(spark, tables_dir, as_of, window_hours, until))


def topic_velocity(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window_hours: float = 3, until=None):
    """Mentions per hour of active span for every title of the window."""
    return tr.topic_velocity(_window(spark, tables_dir, as_of, window_hours, until))


def keyword_tokens(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, window_hours: float = 3, until=None):
    """Every kept title token of the window with its post's time and score."""
    return kw.keyword_tokens(_window(spark, tables_dir, as_of, window_hours, until))


def flatten_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All posts with their engagement counters as top-level columns."""
    use_utc(spark)
    return tr.flatten_engagement(read_table(spark, tables_dir, "posts"))


def recent_posts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: float = 1, until=None):
    """All posts made in the last ``hours`` before ``as_of``."""
    use_utc(spark)
    return recent(read_table(spark, tables_dir, "posts"), as_of, hours, until)


def trend_summary(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    window_hours: float = 3,
    min_mentions: int = 5,
    until=None,
) -> DataFrame:
    """The run's console summary: top 10 trends and top 20 keywords in one table."""
    window = _window(spark, tables_dir, as_of, window_hours, until)
    # Both halves read one per-title summary, written once to the checkpoint folder.
    summary = materialize(tr.summarize_topics(window))
    found = tr.trends_from_summary(summary, min_mentions, ordered=False)
    top_words = kw.top_keywords_of(summary, 20)
    return reports.trend_summary(found, top_words)


def trends_from_panes(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    window_hours: float = 3,
    min_mentions: int = 5,
    until=None,
    panes_dir: str | None = None,
) -> DataFrame:
    """The trends of a window, put together from hourly panes.

    Panes are made once from the folder's posts and kept in ``panes_dir``; later windows reuse them and read
    posts only for the hours that they cut through.
    """
    use_utc(spark)
    panes_dir = panes_dir or f"{new_work_dir(spark, 'panes')}/panes"
    posts = read_table(spark, tables_dir, "posts")
    if not path_exists(spark, panes_dir):
        panes.hourly_panes(posts).sort("hour").write.parquet(panes_dir)
    kept = spark.read.schema(panes.PANE).parquet(panes_dir)
    return tr.trends_from_summary(panes.window_from_panes(kept, posts, as_of, window_hours, until), min_mentions)
