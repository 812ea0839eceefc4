"""Reading the engine's tables with their declared schemas.

A table location is a Parquet file or folder. The posts store written by this
engine is partitioned by UTC ``post_date`` (and by load, see
:mod:`postpulse.sources.posts_store`); readers drop partition columns and
return exactly the declared columns, so a plain file and a partitioned store
are interchangeable inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from postpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, schema: T.StructType, *paths: str, keep: tuple = ()) -> DataFrame:
    """Read one or more Parquet locations with a declared schema and union them.

    Partition columns discovered in a folder are dropped unless listed in ``keep``.
    """
    if not paths:
        raise ValueError("at least one path is required")
    frames = []
    for path in paths:
        df = spark.read.schema(schema).parquet(path)
        frames.append(df.select(*schema.fieldNames(), *[c for c in keep if c in df.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a tables folder, with its declared schema.

    Posts stored by date keep ``post_date``, so time filters prune whole days.
    """
    keep = ("post_date",) if name == "posts" else ()
    return read_parquet(spark, schemas.TABLES[name], table_path(tables_dir, name), keep=keep)


def read_posts(spark: SparkSession, *paths: str) -> DataFrame:
    """Posts from files or stores, keeping ``post_date`` when a store provides it.

    Keeping the partition column lets a time filter prune whole days of a
    partitioned store before any file is opened.
    """
    return read_parquet(spark, schemas.POSTS, *paths, keep=("post_date",))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet location can be read (a store that was never written cannot)."""
    try:
        spark.read.schema(T.StructType([T.StructField("_probe", T.StringType())])).parquet(path)
        return True
    except AnalysisException:
        return False
