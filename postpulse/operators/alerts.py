"""Alerts on trending topics that open and close at different marks, and trends that changed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions import scoring
from postpulse.operators.replay import RUN_KEYS

# A topic is hot from these marks on, both inclusive.
VELOCITY_MARK = 1.5
SCORE_MARK = 3.0


def trend_alerts(
    trends: DataFrame, runs: DataFrame, velocity: float = VELOCITY_MARK, trend_score: float = SCORE_MARK
) -> DataFrame:
    """Alerts over a sequence of runs, one row each.

    A topic without an alert gets one at a run where it reaches both marks. The alert closes
    at the first later run where it reaches neither, or isn't a trend at all; one mark is
    enough to keep it open. ``trends`` has every run's trends with their ``run_order``; ``runs`` is the
    schedule, numbered without gaps (``run_order``, ``run_id``, ``as_of``).

    Only runs that say something matter: the state after a run is that of the last one that
    opened or closed. Missing runs need no rows of their own but the first after a presence, which closes.
    """
    fast = F.coalesce(F.col("velocity") >= velocity, F.lit(False))
    strong = F.coalesce(F.col("trend_score") >= trend_score, F.lit(False))
    seen = trends.select(
        F.col("title").alias("topic"),
        "run_order",
        "trend_score",
        F.when(fast & strong, True).when(~fast & ~strong, False).alias("turns"),
    )
    in_order = Window.partitionBy("topic").orderBy("run_order")
    absent = (
        seen.withColumn("following", F.lead("run_order").over(in_order))
        .where("following is null or following > run_order + 1")
        .select("topic", F.col("run_order") + 1, F.lit(None).cast("double"), F.lit(False))
    )
    states = (
        seen.union(absent)
        .join(F.broadcast(runs.select("run_order", "run_id", "as_of")), "run_order")
        .withColumn("open", F.coalesce(F.last("turns", ignorenulls=True).over(in_order), F.lit(False)))
        .withColumn("opens", F.col("open") & ~F.lag("open", 1, False).over(in_order))
        .withColumn("number", F.count_if("opens").over(in_order))
    )
    run = F.struct("run_order", "run_id", "as_of")
    alerts = states.where("number > 0").groupBy("topic", "number").agg(
        F.min(F.when(F.col("open"), run)).alias("opened"),
        F.min(F.when(~F.col("open"), run)).alias("closed"),
        F.count_if("open").alias("runs"),
        F.max(F.when(F.col("open"), F.col("trend_score"))).alias("peak_score"),
    )
    return alerts.select(
        "topic",
        F.col("opened.run_id").alias("opened_run"),
        F.col("opened.as_of").alias("opened_at"),
        F.col("closed.as_of").alias("closed_at"),
        F.when(F.col("closed").isNull(), "active").otherwise("closed").alias("status"),
        "runs",
        "peak_score",
    )


def late_changes(windows: DataFrame) -> DataFrame:
    """Titles whose status in a past run has changed because posts of its window were stored after it.

    ``windows`` are posts tagged with their runs, with ``collected_at``. A post without that time counts as
    stored in time. One aggregation holds both sides, so posts are read and grouped once.
    """
    in_time = F.col("collected_at").isNull() | (F.col("collected_at") <= F.col("as_of"))
    score, comments = F.col("engagement.score"), F.col("engagement.num_comments")
    sums = windows.groupBy(*RUN_KEYS, "title").agg(
        F.count_if(in_time).alias("mentions_then"),
        F.count("*").alias("mentions_now"),
        F.sum(F.when(in_time, score)).alias("score_then"),
        F.sum(score).alias("score_now"),
        F.sum(F.when(in_time, comments)).alias("comments_then"),
        F.sum(comments).alias("comments_now"),
    )

    def status(side: str):
        total = scoring.trend_score(F.col(f"score_{side}"), F.col(f"mentions_{side}"), F.col(f"comments_{side}"))
        return F.when(F.col(f"mentions_{side}") >= F.col("min_mentions"), scoring.status(total))

    return (
        sums.where("mentions_then < mentions_now")
        .withColumns({"status_then": status("then"), "status_now": status("now")})
        .where("not (status_then <=> status_now)")
        .select("run_id", "title", "status_then", "status_now", "mentions_then", "mentions_now")
    )
