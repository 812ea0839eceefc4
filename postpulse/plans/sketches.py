"""Frequent title words and titles over all stored posts, with bounded-error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.keywords import keyword_tokens
from postpulse.operators.sketches import frequent_items
from postpulse.session import use_utc
from postpulse.sources.tables import read_table


def approx_keyword_counts(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Title words making up at least ``phi`` of all kept tokens, counts within ``eps`` of the total."""
    use_utc(spark)
    tokens = keyword_tokens(read_table(spark, tables_dir, "posts").where(F.col("title").isNotNull()))
    return frequent_items(tokens.select("word"), "word", phi, eps).select(
        F.col("item").alias("word"), F.col("count").alias("frequency")
    )


def approx_top_titles(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Titles holding at least ``phi`` of all titled posts, mention counts within ``eps`` of the total."""
    use_utc(spark)
    titles = read_table(spark, tables_dir, "posts").select("title")
    return frequent_items(titles, "title", phi, eps).select(
        F.col("item").alias("title"), F.col("count").alias("mentions")
    )
