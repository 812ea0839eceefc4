"""Dashboard and store reports: timelines, distributions, counters and top-k reads.

Every report is one aggregation or one top-k over a single table. Counters
that combine several tables are scalar subqueries, one value each. Top-k reads use ``orderBy().limit()``, which Spark plans as a
per-partition top-k followed by a merge (no global sort); a limit of 0 means
every row, which does need the global sort.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.window import since
from postpulse.schemas import KEYWORD_LOG_COLUMNS, TREND_STORE_COLUMNS
from postpulse.session import DEFAULT_AS_OF, utc

ACTIVE_STATUSES = ["viral", "rising"]
ACTIVE_TREND_HOURS = 24
RECENT_POST_HOURS = 1
ACTIVE_ALERT_STATUS = "active"


def _check_limit(limit: int) -> int:
    if limit is None or limit < 0:
        raise ValueError(f"limit must be 0 (all rows) or positive, got {limit!r}")
    return limit


def _limited(df: DataFrame, limit: int) -> DataFrame:
    return df if _check_limit(limit) == 0 else df.limit(limit)


def score_or_zero(score: Column) -> Column:
    """Summed post score of a group, 0 when every score is null."""
    return F.coalesce(F.sum(score), F.lit(0).cast("bigint"))


def timeline(posts: DataFrame, as_of: datetime | str = DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Posts and summed score per UTC clock hour since ``as_of - hours``, oldest first.

    The cutoff need not be on the hour, so the first bucket may be partial;
    hours without posts are absent.
    """
    cutoff = utc(as_of) - timedelta(hours=hours)
    recent = since(posts, "timestamp", cutoff)
    hourly = recent.groupBy(F.date_trunc("hour", F.col("timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("count"),
        score_or_zero(F.col("engagement.score")).alias("total_score"),
    )
    return hourly.orderBy("hour_start").select(
        F.date_format("hour_start", "yyyy-MM-dd HH:00").alias("hour"), "count", "total_score"
    )


def source_distribution(posts: DataFrame) -> DataFrame:
    """Post count and summed score per exact source value; null is its own group."""
    return posts.groupBy("source").agg(
        F.count(F.lit(1)).alias("count"),
        score_or_zero(F.col("engagement.score")).alias("total_engagement"),
    )


def source_category_matrix(posts: DataFrame) -> DataFrame:
    """Post count and summed score per (source, category) pair; nulls are their own groups.

    The cross-tab behind a combined breakdown panel: its counts sum to the
    source distribution over categories and to the category distribution
    over sources.
    """
    return posts.groupBy("source", "category").agg(
        F.count(F.lit(1)).alias("count"),
        score_or_zero(F.col("engagement.score")).alias("total_engagement"),
    )


def category_distribution(posts: DataFrame) -> DataFrame:
    """Post count per exact category, largest first, then category (null last)."""
    return (
        posts.groupBy("category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("category").asc_nulls_last())
    )


def is_active_trend(as_of: datetime | str) -> Column:
    cutoff = utc(as_of) - timedelta(hours=ACTIVE_TREND_HOURS)
    return F.col("status").isin(ACTIVE_STATUSES) & (F.col("detected_at") >= F.lit(cutoff))


def active_trends(store: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Stored trends that are viral or rising and were detected in the last 24 hours."""
    return store.where(is_active_trend(as_of)).select("topic", "status", "trend_score", "detected_at")


def _scalar(df: DataFrame, value: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar subquery column."""
    return df.select(value).scalar()


def table_counts(posts: DataFrame, store: DataFrame, log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Row counts of the four stores and the number of alerts whose status is exactly 'active'."""
    spark = posts.sparkSession
    return spark.range(1).select(
        _scalar(posts, F.count(F.lit(1))).alias("total_raw_data"),
        _scalar(store, F.count(F.lit(1))).alias("total_trends"),
        _scalar(log, F.count(F.lit(1))).alias("total_keywords"),
        _scalar(alerts, F.count_if(F.col("status") == F.lit(ACTIVE_ALERT_STATUS))).alias("active_alerts"),
    )


def dashboard_stats(
    posts: DataFrame, store: DataFrame, log: DataFrame, as_of: datetime | str = DEFAULT_AS_OF
) -> DataFrame:
    """Headline counters: documents, trends, active trends, recent posts, keyword rows, update time.

    Each counter is a scalar subquery; Spark merges the ones over the same
    table, so each table is scanned once.
    """
    as_of = utc(as_of)
    recent_cutoff = as_of - timedelta(hours=RECENT_POST_HOURS)
    spark = posts.sparkSession
    return spark.range(1).select(
        _scalar(posts, F.count(F.lit(1))).alias("total_documents"),
        _scalar(store, F.count(F.lit(1))).alias("total_trends"),
        _scalar(store, F.count_if(is_active_trend(as_of))).alias("active_trends"),
        _scalar(posts, F.count_if(F.col("timestamp") >= F.lit(recent_cutoff))).alias("recent_data"),
        _scalar(log, F.count(F.lit(1))).alias("keywords_count"),
        F.lit(as_of).alias("last_update"),
    )


def trend_rank_order() -> list[Column]:
    """Stored trends by score, NaN as null and nulls last (+Infinity first), then topic."""
    score = F.nanvl(F.col("trend_score"), F.lit(None).cast("double"))
    return [score.desc_nulls_last(), F.col("topic").asc_nulls_last()]


def top_trends(store: DataFrame, limit: int = 20) -> DataFrame:
    """The highest-scoring stored trends regardless of age or status; 0 means all."""
    return _limited(store.orderBy(*trend_rank_order()), limit).select(*TREND_STORE_COLUMNS)


def keyword_rank_order() -> list[Column]:
    return [F.col("frequency").desc(), F.col("keyword").asc_nulls_last(), F.col("timestamp").desc()]


def top_keywords(log: DataFrame, limit: int = 30) -> DataFrame:
    """The most frequent keyword-log rows across all runs, not merged; 0 means all."""
    return _limited(log.orderBy(*keyword_rank_order()), limit).select(*KEYWORD_LOG_COLUMNS)


def trend_summary(trends: DataFrame, keywords: DataFrame, trend_rows: int = 10, keyword_rows: int = 20) -> DataFrame:
    """A run's console summary: the top trends and the top keywords as one table."""
    top_t = trends.orderBy(F.col("trend_score").desc_nulls_last(), F.col("title").asc_nulls_last()).limit(trend_rows)
    top_k = keywords.orderBy(F.col("frequency").desc(), F.col("word").asc()).limit(keyword_rows)
    by_score = F.row_number().over(
        _single_window(F.col("trend_score").desc_nulls_last(), F.col("title").asc_nulls_last())
    )
    by_freq = F.row_number().over(_single_window(F.col("frequency").desc(), F.col("word").asc()))
    trend_part = top_t.select(
        F.lit("trend").alias("section"),
        by_score.cast("int").alias("rank"),
        F.col("title").alias("name"),
        "trend_score",
        "mentions",
        "status",
        "velocity",
        F.lit(None).cast("bigint").alias("frequency"),
        F.lit(None).cast("bigint").alias("total_engagement"),
    )
    keyword_part = top_k.select(
        F.lit("keyword").alias("section"),
        by_freq.cast("int").alias("rank"),
        F.col("word").alias("name"),
        F.lit(None).cast("double").alias("trend_score"),
        F.lit(None).cast("bigint").alias("mentions"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("velocity"),
        "frequency",
        "total_engagement",
    )
    return trend_part.unionByName(keyword_part)


def _single_window(*order: Column):
    """Ordering window over an already limited, bounded input (a top-k result)."""
    return Window.partitionBy(F.lit(1)).orderBy(*order)


def ranked(top: DataFrame, *order: Column) -> DataFrame:
    """Number the rows of a bounded top-k result from 1 in the given order."""
    return top.withColumn("rank", F.row_number().over(_single_window(*order)).cast("int"))


def run_starts(log: DataFrame, gap_us: int) -> DataFrame:
    """The first timestamp of every run in the log, in microseconds as ``us``.

    Timestamps form one run while neighbours lie less than ``gap_us``
    apart. Instead of ordering the whole log in one task, distinct timestamps
    are bucketed by ``gap``-long slots; a timestamp's predecessor is found
    inside its own slot or is the latest timestamp of the previous slot, so
    each step is a per-slot window or a per-slot aggregate.
    """
    stamps = log.select(F.unix_micros("timestamp").alias("us")).where(F.col("us").isNotNull()).distinct()
    stamps = stamps.withColumn("slot", F.floor(F.col("us") / F.lit(gap_us)))
    in_slot = Window.partitionBy("slot").orderBy("us")
    with_prev = stamps.withColumn("prev_in_slot", F.lag("us").over(in_slot))
    slot_last = stamps.groupBy("slot").agg(F.max("us").alias("slot_last")).select(
        (F.col("slot") + 1).alias("slot"), "slot_last"
    )
    linked = with_prev.join(slot_last, "slot", "left").withColumn(
        "prev", F.coalesce(F.col("prev_in_slot"), F.col("slot_last"))
    )
    return linked.where(F.col("prev").isNull() | (F.col("us") - F.col("prev") >= F.lit(gap_us))).select("us")


def run_keywords(log: DataFrame, run_at: datetime | str | None = None, gap_seconds: float = 1.0) -> DataFrame:
    """The keyword rows one past run stored: the chain of log timestamps containing ``run_at``."""
    starts = run_starts(log, int(gap_seconds * 1_000_000))

    if run_at is None:
        target = _scalar(log, F.max(F.unix_micros("timestamp")))
    else:
        target = F.unix_micros(F.lit(utc(run_at)))
    lo = _scalar(starts.where(F.col("us") <= target), F.max("us"))
    hi = _scalar(starts.where(F.col("us") > target), F.min("us"))
    stamped = log.withColumn("us", F.unix_micros("timestamp"))
    in_chain = (F.col("us") >= lo) & (hi.isNull() | (F.col("us") < hi))
    # run_at inside the silence after a chain selects nothing.
    chain_end = _scalar(stamped.where(in_chain), F.max("us"))
    chosen = stamped.where(in_chain & (target <= chain_end))
    return chosen.orderBy(F.col("frequency").desc(), F.col("keyword").asc_nulls_last()).select(*KEYWORD_LOG_COLUMNS)


def keyword_momentum(log: DataFrame, gap_seconds: float = 1.0) -> DataFrame:
    """How each keyword's frequency changed between the latest run in the log and the one before.

    A keyword missing from a run has frequency 0 there, as all have before the first run. One that a
    run repeats counts once, with its highest frequency. Fastest risers come first.
    """
    latest = run_starts(log, int(gap_seconds * 1_000_000)).orderBy(F.col("us").desc()).limit(2).collect()
    since = latest[0]["us"] if latest else 0
    stamped = log.withColumn("us", F.unix_micros("timestamp")).where(F.col("us") >= (latest[-1]["us"] if latest else 0))
    frequency = lambda chosen: F.coalesce(F.max(F.when(chosen, F.col("frequency"))), F.lit(0).cast("long"))
    return (
        stamped.groupBy("keyword")
        .agg(frequency(F.col("us") >= since).alias("frequency"), frequency(F.col("us") < since).alias("previous_frequency"))
        .withColumn("change", F.col("frequency") - F.col("previous_frequency"))
        .orderBy(F.col("change").desc(), F.col("keyword").asc())
    )
