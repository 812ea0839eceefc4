"""Exact positions in a global sort order, without gathering the rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import new_work_dir

# monotonically_increasing_id() keeps the row's place within its partition in the low 33 bits.
ROW_BITS = 33


def with_position(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add each row's 0-based position in the order of ``order`` as the long column ``name``.

    The sorted rows are written once to the shared work folder together with
    their place in it. Both the places and the sizes of the partitions are
    then read from that copy, so they agree whatever the optimiser does, and a
    lost executor costs no more than a reread. The only broadcast table has
    one row per sorted partition.
    """
    location = new_work_dir(df.sparkSession, "positions")
    place, part, before = f"{name}__place", f"{name}__part", f"{name}__before"
    (
        df.orderBy(*order)
        .withColumn(place, F.monotonically_increasing_id())
        .write.parquet(location)
    )
    ordered = df.sparkSession.read.parquet(location).withColumn(part, F.shiftright(place, ROW_BITS))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ordered.groupBy(part)
        .agg(F.count("*").alias(name))
        .select(part, F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(before))
    )
    return (
        ordered.join(F.broadcast(offsets), part)
        .withColumn(name, F.col(before) + F.col(place) - F.shiftleft(F.col(part), ROW_BITS))
        .drop(place, part, before)
    )
