"""Session settings, run clocks and the shared work area.

All times in this engine are UTC. Job entry points pin the session time zone
to UTC so that hour buckets, post dates and display strings do not depend on
where the Spark driver happens to run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2026, 3, 15, tzinfo=timezone.utc)

# Settings a session for this engine should carry; `configure` applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs are tuned for (UTC, adaptive execution, pruning)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; labels and post dates are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def utc(value: datetime | str | None) -> datetime | None:
    """Normalise a clock value to an aware UTC datetime.

    Strings are ISO-8601; a trailing ``Z`` means UTC. Naive datetimes are
    taken as UTC wall-clock time.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def window_bounds(
    as_of: datetime | str, window_hours: float, until: datetime | str | None = None
) -> tuple[datetime, datetime | None]:
    """The inclusive lower bound and optional exclusive upper bound of a trailing window."""
    end = utc(as_of)
    return end - timedelta(hours=window_hours), utc(until)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a session without one gets a folder in its SQL warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep stores, snapshots and stream checkpoints.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``) when one
    is set, otherwise one in the SQL warehouse folder. Both are shared by every
    executor, unlike a machine-local temporary folder.
    """
    return checkpoint_dir(spark).rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one job run."""
    return f"{work_root(spark)}/postpulse/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there, cutting its lineage.

    Used where one intermediate result feeds several branches of a plan, so
    the work behind it runs once.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored narrow table for broadcast if it has at most ``rows`` rows; else leave the join to shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
