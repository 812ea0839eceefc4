"""Dashboard display jobs: translated titles, cards, tags and JSON feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import display, reports
from postpulse.session import DEFAULT_AS_OF, new_work_dir, use_utc
from postpulse.sources.tables import read_table


def _read(spark, tables_dir, name):
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def write_json_lines(docs: DataFrame, location: str) -> None:
    """Write one document per line, in rank order, as text files."""
    docs.orderBy("rank").select("doc").coalesce(1).write.mode("errorifexists").text(location)


def translate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """French rendering of every stored trend title through the glossary."""
    return display.translate_titles(_read(spark, tables_dir, "trend_store"), _read(spark, tables_dir, "glossary"))


def trend_cards(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Display lines for the top stored trends."""
    return display.trend_cards(_read(spark, tables_dir, "trend_store"), _read(spark, tables_dir, "glossary"), limit)


def stats_cards(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard counters as display text."""
    stats = reports.dashboard_stats(
        _read(spark, tables_dir, "posts"),
        _read(spark, tables_dir, "trend_store"),
        _read(spark, tables_dir, "keyword_log"),
        as_of,
    )
    return display.stats_cards(stats)


def keyword_tags(spark: SparkSession, tables_dir: str, limit: int = 30) -> DataFrame:
    """The top keyword-log rows as tags with compact counts."""
    return display.keyword_tags(_read(spark, tables_dir, "keyword_log"), limit)


def trending_feed(spark: SparkSession, tables_dir: str, limit: int = 20, out_dir: str | None = None) -> DataFrame:
    """The top stored trends as JSON documents, also written as JSON lines."""
    docs = display.trending_feed(_read(spark, tables_dir, "trend_store"), limit)
    write_json_lines(docs, out_dir or new_work_dir(spark, "trending-feed"))
    return docs


def keywords_feed(spark: SparkSession, tables_dir: str, limit: int = 30, out_dir: str | None = None) -> DataFrame:
    """The top keyword-log rows as JSON documents, also written as JSON lines."""
    docs = display.keywords_feed(_read(spark, tables_dir, "keyword_log"), limit)
    write_json_lines(docs, out_dir or new_work_dir(spark, "keywords-feed"))
    return docs
