"""Dashboard report jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import reports
from postpulse.session import DEFAULT_AS_OF, use_utc
from postpulse.sources.tables import read_table


def _read(spark, tables_dir, name):
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def timeline(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, hours: float = 24) -> DataFrame:
    """Posts and summed score per clock hour over the last ``hours``, oldest first."""
    return reports.timeline(_read(spark, tables_dir, "posts"), as_of, hours)


def source_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post count and summed score per source over all posts."""
    return reports.source_distribution(_read(spark, tables_dir, "posts"))


def source_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post count and summed score per (source, category) pair over all posts."""
    return reports.source_category_matrix(_read(spark, tables_dir, "posts"))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post count per category over all posts, largest first."""
    return reports.category_distribution(_read(spark, tables_dir, "posts"))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of posts, trend store and keyword log, and the number of active alerts."""
    return reports.table_counts(
        _read(spark, tables_dir, "posts"),
        _read(spark, tables_dir, "trend_store"),
        _read(spark, tables_dir, "keyword_log"),
        _read(spark, tables_dir, "alerts"),
    )


def dashboard_stats(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline counters of the dashboard at ``as_of``."""
    return reports.dashboard_stats(
        _read(spark, tables_dir, "posts"),
        _read(spark, tables_dir, "trend_store"),
        _read(spark, tables_dir, "keyword_log"),
        as_of,
    )


def active_trends(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored viral or rising trends detected in the last 24 hours."""
    return reports.active_trends(_read(spark, tables_dir, "trend_store"), as_of)


def top_trends(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The highest-scoring stored trends; 0 means all."""
    return reports.top_trends(_read(spark, tables_dir, "trend_store"), limit)


def top_keywords(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """The most frequent keyword-log rows across runs; 0 means all."""
    return reports.top_keywords(_read(spark, tables_dir, "keyword_log"), limit)


def run_keywords(spark: SparkSession, tables_dir: str, run_at=None, gap_seconds: float = 1.0) -> DataFrame:
    """The keyword rows stored by the run at ``run_at`` (default: the latest run)."""
    return reports.run_keywords(_read(spark, tables_dir, "keyword_log"), run_at, gap_seconds)
