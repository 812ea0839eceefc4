"""The dashboard snapshot: all six dashboard datasets for one clock, published together.

Every dataset is computed with the same ``as_of``; the rows of all six are
unioned into one table of ``dataset, item, payload`` and written to a folder of
their own, partitioned by dataset. Only then does a pointer name that folder, and
readers follow the pointer, so they see the six datasets together or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.display import json_document
from postpulse.operators import display, reports
from postpulse.session import DEFAULT_AS_OF, materialize, new_work_dir, use_utc, utc
from postpulse.sources.pointers import current_location, record_current
from postpulse.sources.tables import read_table

SNAPSHOT_COLUMNS = ["dataset", "item", "payload"]


def _rows(name: str, df: DataFrame, item: Column) -> DataFrame:
    return df.select(
        F.lit(name).alias("dataset"), item.cast("int").alias("item"), json_document([F.col(c) for c in df.columns]).alias("payload")
    )


def snapshot_datasets(
    posts: DataFrame, store: DataFrame, log: DataFrame, glossary: DataFrame, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """The six dashboard datasets as ``dataset, item, payload`` rows."""
    as_of = utc(as_of)
    stats = display.stats_cards(reports.dashboard_stats(posts, store, log, as_of))
    cards = display.trend_cards(store, glossary, 10)
    tags = display.keyword_tags(log, 30)
    hours = reports.ranked(reports.timeline(posts, as_of, 24), F.col("hour").asc())
    # Both breakdowns come from one (source, category) aggregate, written once.
    matrix = materialize(reports.source_category_matrix(posts))
    by_source = matrix.groupBy("source").agg(
        F.sum("count").cast("bigint").alias("count"), F.sum("total_engagement").cast("bigint").alias("total_engagement")
    )
    by_category = matrix.groupBy("category").agg(F.sum("count").cast("bigint").alias("count"))
    sources = display.global_rank(by_source, [F.col("count").desc(), F.col("source").asc_nulls_last()])
    categories = display.global_rank(by_category, [F.col("count").desc(), F.col("category").asc_nulls_last()])
    parts = [
        _rows("stats", stats, F.lit(1)),
        _rows("trends", cards, F.col("rank")),
        _rows("keywords", tags, F.col("rank")),
    ]
    timeline_rows = hours.select(
        F.lit("timeline").alias("dataset"),
        F.col("rank").cast("int").alias("item"),
        json_document([F.col("hour"), F.col("count"), F.col("total_score")]).alias("payload"),
    )
    source_rows = sources.select(
        F.lit("sources").alias("dataset"),
        F.col("rank").cast("int").alias("item"),
        json_document([F.col("source"), F.col("count"), F.col("total_engagement")]).alias("payload"),
    )
    category_rows = categories.select(
        F.lit("categories").alias("dataset"),
        F.col("rank").cast("int").alias("item"),
        json_document([F.col("category"), F.col("count")]).alias("payload"),
    )
    result = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return result.unionByName(timeline_rows).unionByName(source_rows).unionByName(category_rows)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The six datasets published last under ``out_dir``; no rows before the first."""
    location = current_location(spark, f"{out_dir}/current")
    if location is None:
        return spark.createDataFrame([], "dataset STRING, item INT, payload STRING")
    stored = spark.read.schema("item INT, payload STRING, dataset STRING").json(location)
    return stored.select(*SNAPSHOT_COLUMNS)


def dashboard_snapshot(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Compute the six datasets for ``as_of``, publish them together as JSON lines, and read them back."""
    use_utc(spark)
    out_dir = out_dir or new_work_dir(spark, "dashboard")
    datasets = snapshot_datasets(
        read_table(spark, tables_dir, "posts"),
        read_table(spark, tables_dir, "trend_store"),
        read_table(spark, tables_dir, "keyword_log"),
        read_table(spark, tables_dir, "glossary"),
        as_of,
    )
    location = f"{out_dir}/versions/{uuid.uuid4().hex}"
    datasets.write.mode("errorifexists").partitionBy("dataset").json(location)
    record_current(spark, f"{out_dir}/current", location)
    return read_snapshot(spark, out_dir)
