"""Hourly panes: sums for each hour and title from which the summary of any window is put together.

The sums of a pane can be added to those of any other. So late posts only add panes of their own, and a window
of weeks reads hourly sums instead of posts. Only the hours that a window cuts through are read from posts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.trends import SUMMARY_COLUMNS
from postpulse.operators.window import since
from postpulse.session import utc

PANE = (
    "hour timestamp, title string, mentions long, score long, scored long, comments long, ratio double, rated long, "
    "sources array<string>, subreddits array<string>, first_seen timestamp, last_seen timestamp"
)


def hourly_panes(posts: DataFrame) -> DataFrame:
    """The pane of every clock hour and exact title; posts without a time have none."""
    return posts.where("timestamp is not null").groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "title").agg(
        F.count("*").alias("mentions"),
        F.sum("engagement.score").alias("score"),
        F.count("engagement.score").alias("scored"),
        F.sum("engagement.num_comments").alias("comments"),
        F.sum("engagement.upvote_ratio").alias("ratio"),
        F.count("engagement.upvote_ratio").alias("rated"),
        F.collect_set("source").alias("sources"),
        F.collect_set("subreddit").alias("subreddits"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def combine_panes(panes: DataFrame) -> DataFrame:
    """One summary for each title, as the trend query takes it, from any panes."""
    members = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
    return panes.groupBy("title").agg(
        F.sum("mentions").alias("mentions"),
        F.sum("score").alias("total_score"),
        F.try_divide(F.sum("score"), F.sum("scored")).alias("avg_score"),
        F.sum("comments").alias("total_comments"),
        F.try_divide(F.sum("ratio"), F.sum("rated")).alias("avg_upvote_ratio"),
        members("sources"),
        members("subreddits"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ).select(*SUMMARY_COLUMNS)


def window_from_panes(
    panes: DataFrame,
    posts: DataFrame,
    as_of: datetime | str,
    window_hours: float,
    until: datetime | str | None = None,
) -> DataFrame:
    """The topic summary of ``as_of - window_hours <= timestamp`` (and ``< until``): whole hours from panes."""
    start, end = utc(as_of) - timedelta(hours=window_hours), utc(until)
    if end is not None and end <= start:
        return combine_panes(panes.limit(0))
    floor = lambda time: time.replace(minute=0, second=0, microsecond=0)
    whole_start = floor(start) if floor(start) == start else floor(start) + timedelta(hours=1)
    if end is None:
        edges, whole_end = [(start, whole_start)], None
    elif floor(end) < whole_start:  # the window lies within one hour
        edges, whole_end = [(start, end)], whole_start
    else:
        edges, whole_end = [(start, whole_start), (floor(end), end)], floor(end)
    parts = since(panes, "hour", whole_start, whole_end)
    for first, last in edges:
        if first < last:
            parts = parts.unionByName(hourly_panes(since(posts, "timestamp", first, last)))
    return combine_panes(parts)
