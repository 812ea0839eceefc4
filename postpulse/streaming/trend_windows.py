"""Trailing-window trends kept up to date from partial sums, without aggregating the window again.

Every title keeps one partial sum for each minute of its posts. New posts are added to their minutes, and a
timer drops minutes that have left the window; nothing else is touched. The watermark trails the latest
post by the window's length, so posts that are too late for it are those that no window
needs, and all others count, in whatever order they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from postpulse.operators import trends as tr
from postpulse.session import new_work_dir, use_utc
from postpulse.sources.tables import path_exists
from postpulse.streaming.sources import posts_stream, run_available

MINUTE = 60_000_000
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# What a title's posts of one minute add up to; times are in microseconds.
SUMS = (
    "minute long, mentions long, score long, scored long, comments long, commented long, "
    "ratio double, rated long, sources array<string>, subreddits array<string>, first long, last long"
)
SUMMARY = (
    "title string, mentions long, total_score long, avg_score double, total_comments long, avg_upvote_ratio double, "
    "sources array<string>, subreddits array<string>, first_us long, last_us long, revision long"
)


Summary = Row(*(column.split()[0] for column in SUMMARY.split(", ")))


def merge(one: tuple, other: tuple) -> tuple:
    """Two partial sums as one; they can be merged in any order and grouping."""
    added = [a + b for a, b in zip(one[1:8], other[1:8])]
    sets = [sorted({*a, *b}) for a, b in zip(one[8:10], other[8:10])]
    return (max(one[0], other[0]), *added, *sets, min(one[10], other[10]), max(one[11], other[11]))


class TitleWindow(StatefulProcessor):
    """The state of one title: its partial sums by minute, and how often its summary has changed."""

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("window", f"revision long, minutes array<struct<{SUMS}>>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        revision, minutes = self._load()
        for row in rows:
            score, comments, ratio = row["score"], row["comments"], row["ratio"]
            new = (
                row["us"] // MINUTE, 1, score or 0, int(score is not None), comments or 0, int(comments is not None),
                ratio or 0.0, int(ratio is not None), [row["source"]] if row["source"] is not None else [],
                [row["subreddit"]] if row["subreddit"] is not None else [], row["us"], row["us"],
            )
            minutes[new[0]] = merge(minutes[new[0]], new) if new[0] in minutes else new
        yield self._store(key, revision, minutes, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield self._store(key, *self._load(), timerValues)

    def _load(self) -> tuple[int, dict[int, tuple]]:
        if not self.state.exists():
            return 0, {}
        revision, minutes = self.state.get()
        return revision, {minute[0]: tuple(minute) for minute in minutes}

    def _store(self, key, revision: int, minutes: dict[int, tuple], timer_values) -> Row:
        """Drop minutes that have left the window, wake up for the next one, and summarise the others."""
        start = timer_values.getCurrentWatermarkInMs() * 1000
        minutes = {minute: sums for minute, sums in minutes.items() if (minute + 1) * MINUTE > start}
        revision += 1
        self.state.update((revision, list(minutes.values())))
        if not minutes:
            return Summary(key[0], 0, None, None, None, None, [], [], None, None, revision)
        # Timers go off once the watermark is past them, not when it reaches them.
        self.handle.registerTimer((min(minutes) + 1) * MINUTE // 1000 - 1)
        total, *others = minutes.values()
        for sums in others:
            total = merge(total, sums)
        _, mentions, score, scored, comments, commented, ratio, rated, sources, subreddits, first, last = total
        return Summary(
            key[0], mentions, score if scored else None, score / scored if scored else None,
            comments if commented else None, ratio / rated if rated else None, sources, subreddits, first, last, revision,
        )

    def close(self) -> None:
        pass


def title_windows(posts: DataFrame, window_hours: int = 3) -> DataFrame:
    """A stream of title summaries over the trailing window, one row whenever a title's changes.

    Posts without a time are left out.
    """
    return (
        posts.where("timestamp is not null")
        .withWatermark("timestamp", f"{window_hours} hours")
        .select(
            "title", "source", "subreddit", "timestamp",
            F.unix_micros("timestamp").alias("us"),
            F.col("engagement.score").alias("score"),
            F.col("engagement.num_comments").alias("comments"),
            F.col("engagement.upvote_ratio").alias("ratio"),
        )
        .groupBy("title")
        .transformWithState(TitleWindow(), SUMMARY, "Update", "EventTime")
    )


def maintain_window(posts: DataFrame, work_dir: str, window_hours: int = 3) -> None:
    """Process the posts that have arrived; changed summaries go to ``work_dir/summaries``, a partition for each batch."""
    spark = posts.sparkSession

    def write(batch: DataFrame, epoch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(epoch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(f"{work_dir}/summaries")
        )

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    try:
        writer = title_windows(posts, window_hours).writeStream.outputMode("update").foreachBatch(write)
        run_available(writer, f"{work_dir}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", before)


def window_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """The current summary of every title that has posts in the window."""
    location = f"{work_dir}/summaries"
    changes = spark.read.schema(SUMMARY).parquet(location) if path_exists(spark, location) else spark.createDataFrame([], SUMMARY)
    latest = changes.groupBy("title").agg(F.max_by(F.struct(*changes.columns[1:]), "revision").alias("now"))
    return latest.select("title", "now.*").where("mentions > 0").withColumns(
        {"first_seen": F.timestamp_micros("first_us"), "last_seen": F.timestamp_micros("last_us")}
    ).select("title", *tr.SUMMARY_COLUMNS[1:])


def live_trends(
    spark: SparkSession,
    tables_dir: str,
    window_hours: int = 3,
    min_mentions: int = 5,
    work_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Trends of the window that ends with the latest post, after all posts that have arrived.

    The window starts at a full minute. Run again on the same ``work_dir``, only new files of ``source`` (by
    default the folder's posts table) are read.
    """
    use_utc(spark)
    work_dir = work_dir or new_work_dir(spark, "live-trends")
    stream = posts_stream(spark, source) if source else posts_stream(spark, tables_dir, "posts.parquet")
    maintain_window(stream, work_dir, window_hours)
    return tr.trends_from_summary(window_summary(spark, work_dir), min_mentions)
