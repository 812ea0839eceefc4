"""Frequent items with bounded-error counts in one pass (mergeable Misra-Gries).

Each task keeps at most ``k`` counters for the values it reads. When the
counter table grows past ``2k`` it is pruned: the ``(k+1)``-th largest count
is subtracted from every counter and non-positive ones are dropped. Every
prune removes at least ``k+1`` times what it subtracts, so a task that read
``n`` values under-counts any value by at most ``n/(k+1)``. Summaries of all
tasks are merged by summing per value; with ``k + 1 >= 1/eps`` every
estimate ``e`` satisfies ``f - eps*N <= e <= f`` for a true count ``f`` of
``N`` values. Returning values with ``e >= (phi - eps) * N`` therefore keeps
every value with ``f >= phi*N`` and none with ``f < (phi - eps)*N``.

Memory per task is bounded by the counter table, a task emits at most ``k``
rows, and a value that makes up a third of the input costs one counter. The
total ``N`` is counted in the same pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.session import materialize

SUMMARY = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def counters_for(eps: float) -> int:
    """Counters per task so that the merged error stays within ``eps * N``."""
    return max(1, math.ceil(1.0 / eps) - 1)


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def summarize_partition(column: str, k: int):
    """A ``mapInPandas`` function emitting one task's counters and its value total."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[column].dropna()
            total += len(values)
            if values.empty:
                continue
            counts = counts.add(values.value_counts(), fill_value=0).astype("int64")
            if len(counts) > 2 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        out = pd.DataFrame({"item": counts.index.astype(object), "count": counts.values.astype("int64")})
        out["is_total"] = False
        yield out
        yield pd.DataFrame({"item": [None], "count": [total], "is_total": [True]})

    return run


def frequent_items(values: DataFrame, column: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Values of ``column`` making up at least ``phi`` of all non-null values, with estimates.

    Returns ``item, count``; estimates never exceed the true count and fall
    short of it by at most ``eps`` of the total.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    k = counters_for(eps)
    summaries = values.select(F.col(column).cast("string").alias(column)).mapInPandas(
        summarize_partition(column, k), SUMMARY
    )
    # Stored, so that the total and the estimates come from one pass over the values.
    merged = materialize(summaries.groupBy("item", "is_total").agg(F.sum("count").alias("count")))
    total = merged.where("is_total").select(F.coalesce(F.sum("count"), F.lit(0))).scalar()
    estimates = merged.where(~F.col("is_total")).select("item", "count")
    # count >= (phi - eps) * N decided on integers, exactly, as count * den >= num * N.
    bound = Fraction(Decimal(repr(phi)) - Decimal(repr(eps)))
    num, den = F.lit(bound.numerator).cast("decimal(38,0)"), F.lit(bound.denominator).cast("decimal(38,0)")
    return (
        estimates.where(F.col("count").cast("decimal(38,0)") * den >= total.cast("decimal(38,0)") * num)
        .where(F.col("count") > 0)
        .select("item", F.col("count").cast("bigint").alias("count"))
    )
