"""Pointers to the current version of a dataset.

A version is written in full to its own folder first and named by the pointer afterwards,
so a write that stops half-way leaves readers with the version before.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from postpulse.sources.tables import path_exists


def record_current(spark: SparkSession, pointer: str, location: str) -> None:
    """Note that the folder ``location`` now holds the current version."""
    row = spark.createDataFrame([(datetime.now(timezone.utc), location)], "recorded_at timestamp, location string")
    row.coalesce(1).write.mode("append").parquet(pointer)


def current_location(spark: SparkSession, pointer: str, default: str | None = None) -> str | None:
    """The folder noted last, or ``default`` before the first."""
    if not path_exists(spark, pointer):
        return default
    latest = spark.read.schema("recorded_at timestamp, location string").parquet(pointer)
    return latest.agg(F.max(F.struct("recorded_at", "location"))["location"]).first()[0] or default
