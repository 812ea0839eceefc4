"""Preference formatting: a shared prompt, then the turns in which two conversations part."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "<|{role}|>\n{text}<|end|>\n"


def render_turn(role: Column, text: Column, template: str = TURN) -> Column:
    """A turn in the training format; a null role or text is rendered as nothing."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(
        F.lit(before), F.coalesce(role, F.lit("")), F.lit(between), F.coalesce(text, F.lit("")), F.lit(after)
    )


def preference_segments(
    chosen: DataFrame, rejected: DataFrame, key: str = "conv_id", trained_role: str = "assistant"
) -> DataFrame:
    """Format pairs of conversations for preference training, one row for each rendered turn.

    Both tables hold turns (``key``, ``turn``, ``role``, ``text``), and a pair
    shares its ``key``. The longest run of first turns in which the two agree
    in role and text comes out once, with ``part`` 'prompt'; the later turns
    come out as 'chosen' and 'rejected'. ``trained`` marks the text that the
    loss counts: the completions' turns of ``trained_role``. Concatenating a
    part's rows by ``turn`` (then ``role``, ``text``) gives its string.

    Conversations stay in rows, so one of any length is spread over tasks.
    Rows that repeat a turn belong to it together and agree only if the other
    side repeats it alike. Null turns come before all others. A conversation
    without a counterpart has no prompt. Surplus columns are dropped.
    """
    columns = ["turn", "role", "text"]
    sides = [
        df.select(F.col(key).alias("pair"), *columns, F.lit(side).alias("side"))
        for df, side in ((chosen, 1), (rejected, -1))
    ]
    turns = sides[0].unionByName(sides[1]).withColumn("turn", F.coalesce("turn", F.lit(-1)))
    # A turn agrees if the hashes of its rows on both sides cancel out. Hashes skip nulls, so the role's is told apart.
    weight = F.col("side") * F.xxhash64("role", F.col("role").isNull(), "text").cast("decimal(20,0)")
    parting = (
        turns.groupBy("pair", "turn")
        .agg(F.sum(weight).alias("difference"), F.sum("side").alias("surplus"))
        .groupBy("pair")
        .agg(
            F.min(
                F.when((F.col("difference") != 0) | (F.col("surplus") != 0), F.col("turn"))
            ).alias("parting")
        )
        .withColumnRenamed("pair", "of")
    )
    shared = F.col("parting").isNull() | (F.col("turn") < F.col("parting"))
    part = F.when(shared, "prompt").when(F.col("side") == 1, "chosen").otherwise("rejected")
    return (
        turns.join(parting, F.col("pair").eqNullSafe(F.col("of")))
        .where(~shared | (F.col("side") == 1))
        .select(
            F.col("pair").alias(key),
            part.alias("part"),
            "turn",
            "role",
            render_turn(F.col("role"), F.col("text")).alias("text"),
            (~shared & F.coalesce(F.col("role") == trained_role, F.lit(False))).alias("trained"),
        )
    )
