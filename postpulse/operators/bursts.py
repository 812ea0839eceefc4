"""Bursts: stretches of hours in which a title is posted about unusually often.

Every hour of a title is quiet or bursting. A quiet hour expects the title's mean number of posts, a
bursting one twice that; each hour costs more the less likely its posts are in its state, and
each start of a burst costs extra. The cheapest sequence of states gives the bursts. Hours without posts
differ only in their number, so the search steps from one hour with posts to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_bursts(hours: list[int], posts: list[int], mean: float, start_cost: float) -> list[tuple[int, int, int, float]]:
    """First and last hour, posts and weight of every burst of one title.

    ``hours`` are those with posts, ascending. The weight is what the bursting hours save against quiet ones.
    """
    quiet, done = 0.0, None  # the saving so far when quiet, and the bursts behind it as linked pairs
    bursting, begun, behind = float("-inf"), 0, None
    before = hours[0] if hours else 0
    for hour, count in zip(hours, posts):
        bursting -= mean * (hour - before - 1) if hour > before else 0
        if quiet - start_cost >= bursting:
            bursting, begun, behind = quiet - start_cost, hour, done
        bursting += count * log(2) - mean
        if bursting > quiet:
            quiet, done = bursting, ((begun, hour), behind)
        before = hour
    found = []
    while done:
        (first, last), done = done
        inside = sum(count for hour, count in zip(hours, posts) if first <= hour <= last)
        found.append((first, last, inside, inside * log(2) - mean * (last - first + 1)))
    return found[::-1]


def title_bursts(posts: DataFrame) -> DataFrame:
    """The bursts of every title, over all hours from the earliest to the latest post.

    Posts without title or time are left out; repeated rows count. A title's hours are counted before they are
    brought together, so a popular title is no larger than the time span has hours. Titles with too few
    posts to pay for the start of a burst are dropped before that.
    """
    hourly = (
        posts.where("title is not null and timestamp is not null")
        .groupBy("title", F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"))
        .agg(F.count("*").alias("posts"))
    )
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()
    span = 1 if first is None else last - first + 1

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (title, *burst)
                for title, total, by_hour in zip(frame["title"], frame["total"], frame["by_hour"])
                for burst in best_bursts(
                    [row["hour"] for row in by_hour], [row["posts"] for row in by_hour], total / span, log(span)
                )
            ]
            yield pd.DataFrame(rows, columns=["title", "first", "last", "posts", "weight"])

    titles = (
        hourly.groupBy("title")
        .agg(F.sum("posts").alias("total"), F.sort_array(F.collect_list(F.struct("hour", "posts"))).alias("by_hour"))
        .where(F.col("total") * log(2) >= log(span))
    )
    found = titles.mapInPandas(decode, "title string, first long, last long, posts long, weight double")
    return found.select(
        "title",
        F.timestamp_seconds(F.col("first") * 3600).alias("burst_start"),
        F.timestamp_seconds((F.col("last") + 1) * 3600).alias("burst_end"),
        "posts",
        "weight",
    )
