"""Jobs over past runs and the whole posting history: alerts, late corrections and bursts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import alerts, bursts, replay
from postpulse.plans.runs import CHUNK_SCHEDULE, RUNS_PER_CHUNK
from postpulse.session import new_work_dir, use_utc
from postpulse.sources.tables import read_table


def schedule_chunks(spark: SparkSession, tables_dir: str, runs_per_chunk: int = RUNS_PER_CHUNK) -> list[DataFrame]:
    """The run schedule in time order, ties by run id, numbered from 0 and cut into chunks for replaying."""
    schedule = read_table(spark, tables_dir, "analysis_runs")
    plan = schedule.select("run_id", "as_of", "window_hours", "min_mentions").orderBy("as_of", "run_id").collect()
    rows = [(order, *run) for order, run in enumerate(plan)]
    starts = range(0, max(len(rows), 1), runs_per_chunk)
    return [spark.createDataFrame(rows[start : start + runs_per_chunk], CHUNK_SCHEDULE) for start in starts]


def trend_alerts(
    spark: SparkSession,
    tables_dir: str,
    velocity: float = alerts.VELOCITY_MARK,
    trend_score: float = alerts.SCORE_MARK,
    alerts_dir: str | None = None,
) -> DataFrame:
    """Alerts of all scheduled runs, written to a fresh alerts store and read back from it."""
    use_utc(spark)
    alerts_dir = alerts_dir or f"{new_work_dir(spark, 'alerts')}/alerts"
    posts, chunks = read_table(spark, tables_dir, "posts"), schedule_chunks(spark, tables_dir)
    trends = [replay.run_trends(replay.run_summaries(replay.run_windows(posts, chunk))) for chunk in chunks]
    runs = reduce(DataFrame.unionByName, chunks)
    alerts.trend_alerts(reduce(DataFrame.unionByName, trends), runs, velocity, trend_score).write.parquet(alerts_dir)
    return spark.read.parquet(alerts_dir)


def late_post_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles whose status in a scheduled run would be another with the posts that were stored after it."""
    use_utc(spark)
    posts = read_table(spark, tables_dir, "posts")
    changed = [
        alerts.late_changes(replay.run_windows(posts, chunk, ("collected_at",)))
        for chunk in schedule_chunks(spark, tables_dir)
    ]
    return reduce(DataFrame.unionByName, changed)


def trend_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each title was posted about unusually often."""
    use_utc(spark)
    return bursts.title_bursts(read_table(spark, tables_dir, "posts"))
