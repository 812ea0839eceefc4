"""Data-quality jobs on the posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import quality
from postpulse.schemas import POST_COLUMNS
from postpulse.session import new_work_dir, use_utc
from postpulse.sources import posts_store
from postpulse.sources.tables import read_table


def dedupe_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a posts snapshot with one row per stored post and return it.

    The snapshot is partitioned by UTC post date like every posts store.
    """
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "posts-deduped")
    unique = quality.dedupe_posts(read_table(spark, tables_dir, "posts"))
    posts_store.write_snapshot(unique, out_dir)
    return posts_store.read(spark, out_dir).select(*POST_COLUMNS)


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per url: its latest collection and the number of stored versions."""
    use_utc(spark)
    return quality.latest_post_versions(read_table(spark, tables_dir, "posts"))


def validate_posts(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write the rows breaking each data rule to a quarantine table and count them per rule.

    The counts are read back from the quarantine table (partitioned by rule),
    so posts are scanned once and the counts always agree with what was
    quarantined. Every rule is listed, with 0 when nothing broke it.
    """
    use_utc(spark)
    posts = read_table(spark, tables_dir, "posts")
    quarantine_dir = quarantine_dir or new_work_dir(spark, "posts-quarantine")
    quality.rule_violations(posts).write.mode("errorifexists").partitionBy("rule").parquet(quarantine_dir)
    found = spark.read.parquet(quarantine_dir).groupBy("rule").agg(F.count(F.lit(1)).alias("found"))
    rules = spark.createDataFrame([(r,) for r in quality.RULES], "rule string")
    return rules.join(found, "rule", "left").select(
        "rule", F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("rows")
    )
