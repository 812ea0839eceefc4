"""Keyword weights that halve with a fixed half-life, kept up to date from run to run.

A post's weight at the run's clock is stored, not its weight now. Sums of different runs are brought to
one time by a factor for each run, so stored sums are never rewritten and runs add
up in any order. Posts from after a run's clock wait in the store until a later run reaches them.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import kept_title_tokens
from postpulse.session import utc
from postpulse.sources.tables import path_exists

WEIGHTS = "word string, frequency long, weight double, clock timestamp, run string"
WAITING = "title string, timestamp timestamp, run string"


def _decay(since: Column, until: Column, half_life_hours: float) -> Column:
    hours = (F.unix_micros(until) - F.unix_micros(since)) / 3_600_000_000
    return F.pow(F.lit(0.5), hours / half_life_hours)


def _write(rows: DataFrame, location: str) -> None:
    """Write a run's rows in place of what an earlier attempt of the same run left."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(location)


def _read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(location) if path_exists(spark, location) else spark.createDataFrame([], schema)


def add_posts(
    posts: DataFrame, store_dir: str, as_of: datetime | str, half_life_hours: float = 24, run: str | None = None
) -> None:
    """Take ``posts``, none of which the store has yet, into the store at the clock ``as_of``.

    Only these posts, and those that waited for this clock, are read. The clock never goes back: a run behind
    the latest one takes that one's. A run repeated under its name replaces its own rows. Posts without a
    time are left out.
    """
    spark, run = posts.sparkSession, run or f"run-{uuid.uuid4().hex}"
    waiting_dir = f"{store_dir}/waiting"
    as_of, before = utc(as_of), _read(spark, f"{store_dir}/weights", WEIGHTS).where(F.col("run") != run)
    waited = _read(spark, waiting_dir, WAITING).where(F.col("run") != run)
    earlier = before.agg(F.max("clock")).first()[0]
    if earlier is not None:
        as_of = max(as_of, utc(earlier.astimezone()))
        waited = waited.where(F.col("timestamp") > F.lit(utc(earlier.astimezone())))
    clock = F.lit(as_of)
    new = posts.where("timestamp is not null").select("title", "timestamp")
    titles = (
        new.where(F.col("timestamp") <= clock)
        .unionByName(waited.where(F.col("timestamp") <= clock).select("title", "timestamp"))
        .groupBy("title")
        .agg(F.count("*").alias("mentions"), F.sum(_decay(F.col("timestamp"), clock, half_life_hours)).alias("weight"))
    )
    words = (
        titles.select(F.explode(kept_title_tokens(F.col("title"))).alias("word"), "mentions", "weight")
        .groupBy("word")
        .agg(F.sum("mentions").alias("frequency"), F.sum("weight").alias("weight"))
    )
    _write(new.where(F.col("timestamp") > clock).withColumn("run", F.lit(run)), waiting_dir)
    _write(words.withColumns({"clock": clock, "run": F.lit(run)}), f"{store_dir}/weights")


def word_weights(spark: SparkSession, store_dir: str, as_of: datetime | str, half_life_hours: float = 24) -> DataFrame:
    """Occurrences and decayed weight of every word in the store at ``as_of``, not before the latest run's clock."""
    factor = _decay(F.col("clock"), F.lit(utc(as_of)), half_life_hours)
    return (
        _read(spark, f"{store_dir}/weights", WEIGHTS)
        .groupBy("word")
        .agg(F.sum("frequency").alias("frequency"), F.sum(F.col("weight") * factor).alias("weight"))
    )
