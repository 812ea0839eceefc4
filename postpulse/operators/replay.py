"""Set-based replay of many analysis runs.

Replaying runs one after another costs several Spark jobs per run. Because
an upsert only replaces whole rows, folding a sequence of runs into a store
has a closed form: the final row of a topic comes from the *last* run that
found it as a trend, or from the old store if no run did; a run's trend is
an update when its topic was stored before or found by an earlier run. So a
whole chunk of runs is computed at once:

1. posts are joined to the chunk's run windows by clock hour (a broadcast
   of a few thousand control rows; posts are never shuffled for the join),
   each post landing in every window that contains it;
2. one aggregation keyed on (run, title) gives every run's topic summary,
   reduced map-side;
3. trends, keywords (top 50 per run via a group-limited window), the
   merged store and the per-run counts follow from those summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import kept_title_tokens
from postpulse.operators import trends as tr
from postpulse.operators.merge import merge_trends
from postpulse.schemas import TREND_STORE_COLUMNS

RUN_KEYS = ["run_order", "run_id", "as_of", "min_mentions"]

# Largest (run, hour) table that is broadcast to every task; beyond it the
# join shuffles both sides and adaptive execution splits crowded hours.
BROADCAST_RUN_HOURS = 250_000


def run_windows(posts: DataFrame, runs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Posts tagged with every run whose window ``[as_of - window_hours, as_of)`` holds them.

    ``runs`` is a small control table (one chunk of a schedule) with
    ``run_order, run_id, as_of, window_hours, min_mentions``. Each run is
    expanded into the clock hours its window touches, and posts are matched
    by an equi-join on their hour, then by the exact window bounds, so each
    post is compared only with the runs whose windows cover its hour. The
    (run, hour) table is sized before it is built (window hours + 2 per run)
    and broadcast only below ``BROADCAST_RUN_HOURS`` rows; posts are then
    never shuffled for the join. ``extra`` names further post columns to keep.
    """
    runs = runs.withColumn(
        "window_start", F.col("as_of") - F.make_dt_interval(hours=F.col("window_hours").cast("int"))
    )
    bounds = runs.agg(
        F.min("window_start").alias("lo"),
        F.max("as_of").alias("hi"),
        F.sum(F.col("window_hours") + 2).alias("run_hours"),
    ).first()
    if bounds["lo"] is None:
        empty = runs.select(*RUN_KEYS).schema.fields + [
            posts.schema[c] for c in ("title", "source", "subreddit", "engagement", "timestamp", *extra)
        ]
        return posts.sparkSession.createDataFrame([], T.StructType(empty))
    hours = runs.withColumn(
        "hour",
        F.explode(
            F.sequence(
                F.date_trunc("hour", F.col("window_start")),
                F.date_trunc("hour", F.col("as_of")),
                F.expr("INTERVAL 1 HOUR"),
            )
        ),
    )
    scan = posts.where((F.col("timestamp") >= F.lit(bounds["lo"])) & (F.col("timestamp") < F.lit(bounds["hi"])))
    if "post_date" in scan.columns:
        scan = scan.where(
            (F.col("post_date") >= F.lit(bounds["lo"].date())) & (F.col("post_date") <= F.lit(bounds["hi"].date()))
        )
    scan = scan.withColumn("hour", F.date_trunc("hour", F.col("timestamp")))
    if bounds["run_hours"] <= BROADCAST_RUN_HOURS:
        hours = F.broadcast(hours)
    joined = scan.join(hours, "hour").where(
        (F.col("timestamp") >= F.col("window_start")) & (F.col("timestamp") < F.col("as_of"))
    )
    return joined.select(*RUN_KEYS, "title", "source", "subreddit", "engagement", "timestamp", *extra)


def run_summaries(windows: DataFrame) -> DataFrame:
    """Per (run, title) topic summaries of every run of the chunk."""
    return tr.summarize_topics(windows, keys=RUN_KEYS)


def run_trends(summaries: DataFrame) -> DataFrame:
    """Every run's trends: summaries with at least the run's own minimum mentions, scored."""
    scored = tr.score_topics(summaries.where(F.col("mentions") >= F.col("min_mentions")), keys=RUN_KEYS)
    return scored


def run_keywords(summaries: DataFrame, limit: int = 50) -> DataFrame:
    """Top ``limit`` keywords of every run, ties by word.

    ``row_number() <= limit`` per run is planned with a group limit before
    the shuffle, so a run's words are pre-trimmed on every map task.
    """
    occurrences = summaries.where(F.col("title").isNotNull()).select(
        *RUN_KEYS, F.explode(kept_title_tokens(F.col("title"))).alias("word"), "mentions", "total_score"
    )
    counts = occurrences.groupBy(*RUN_KEYS, "word").agg(
        F.sum("mentions").alias("frequency"), F.sum("total_score").alias("total_engagement")
    )
    rank = F.row_number().over(
        Window.partitionBy("run_order").orderBy(F.col("frequency").desc(), F.col("word").asc())
    )
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= limit).drop("_rank")


def fold_runs(store: DataFrame, trends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store after upserting every run in order, and per-run merge counts.

    Returns ``(merged_store_with_action, per_run_counts)``; per-run counts
    have ``run_order, updated, inserted`` (``kept`` needs the store size and
    is derived by the caller).
    """
    stamped = trends.withColumns(
        {"topic": F.col("title"), "detected_at": F.col("as_of"), "updated_at": F.col("as_of")}
    )
    latest = stamped.groupBy(F.col("topic")).agg(
        F.max_by(F.struct(*TREND_STORE_COLUMNS), F.col("run_order")).alias("row"),
        F.min("run_order").alias("first_order"),
    )
    last_rows = latest.select("row.*")
    merged = merge_trends(store, last_rows)

    stored_keys = store.select(F.col("topic").alias("stored_topic"), F.lit(True).alias("_was_stored"))
    flagged = stamped.select("run_order", "topic").join(
        latest.select(F.col("topic").alias("t"), "first_order"), F.col("topic").eqNullSafe(F.col("t"))
    )
    flagged = flagged.join(stored_keys, F.col("topic").eqNullSafe(F.col("stored_topic")), "left")
    is_update: Column = F.coalesce(F.col("_was_stored"), F.lit(False)) | (F.col("first_order") < F.col("run_order"))
    counts = flagged.groupBy("run_order").agg(
        F.count_if(is_update).alias("updated"), F.count_if(~is_update).alias("inserted")
    )
    return merged, counts
