"""Data-quality operators on the posts table: copies, re-collections and rule checks.

Copies of one post can make up a large share of the table, so nothing here
gathers a key's rows into one task: de-duplication and latest-version
selection are aggregations with map-side partial aggregation, and the
repeated-id check counts ids with an aggregation before joining back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.schemas import POST_COLUMNS
from postpulse.session import broadcast_if_small, materialize


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """One row per distinct ``post_id``; rows sharing an id are identical copies.

    Re-collections of a post under a new id are different posts and stay.
    """
    return posts.select(*POST_COLUMNS).dropDuplicates(["post_id"])


def latest_post_versions(posts: DataFrame) -> DataFrame:
    """One row per url: its most recent collection, and how many rows carry that url.

    The latest row has the greatest ``collected_at`` (null below any time),
    then the greatest ``post_id``. ``max`` over a struct whose leading
    fields are the ordering keys picks that row with a partial aggregation.
    """
    others = [c for c in POST_COLUMNS if c not in ("collected_at", "post_id")]
    picked = posts.where(F.col("url").isNotNull()).groupBy("url").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max(F.struct("collected_at", "post_id", *[F.col(c) for c in others if c != "url"])).alias("latest"),
    )
    return picked.select(
        *[F.col(f"latest.{c}").alias(c) if c != "url" else F.col("url") for c in POST_COLUMNS],
        "versions",
    )


RULES = [
    "null_title",
    "blank_title",
    "null_timestamp",
    "null_engagement",
    "null_score",
    "bad_ratio",
    "negative_comments",
    "repeated_post_id",
]


def row_rules() -> dict[str, Column]:
    """Per-row rule checks: rule name -> condition that a breaking row satisfies."""
    ratio = F.col("engagement.upvote_ratio")
    return {
        "null_title": F.col("title").isNull(),
        # Empty, or only Unicode white space (no-break spaces and newlines included).
        "blank_title": F.col("title").rlike(r"(?U)^\s*$"),
        "null_timestamp": F.col("timestamp").isNull(),
        "null_engagement": F.col("engagement").isNull(),
        "null_score": F.col("engagement").isNotNull() & F.col("engagement.score").isNull(),
        "bad_ratio": F.isnan(ratio)
        | (F.abs(ratio) == F.lit(float("inf")))
        | (ratio < F.lit(0.0))
        | (ratio > F.lit(1.0)),
        "negative_comments": F.col("engagement.num_comments") < F.lit(0),
    }


def repeated_ids(posts: DataFrame) -> DataFrame:
    """Post ids stored more than once, with how many rows carry each."""
    return (
        posts.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def rule_violations(posts: DataFrame) -> DataFrame:
    """Every breaking row once per broken rule, all post columns plus ``rule``.

    The row rules need no exchange. Repeated ids are found from the id column
    alone; only rows that carry one are then taken from the posts.
    """
    rows = posts.select(*POST_COLUMNS)
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in row_rules().items()]))
    repeated = broadcast_if_small(materialize(repeated_ids(posts).select("post_id")))
    return rows.select("*", F.explode(broken).alias("rule")).unionByName(
        rows.join(repeated, "post_id", "left_semi").withColumn("rule", F.lit("repeated_post_id"))
    )


def rule_counts(posts: DataFrame) -> DataFrame:
    """Rows breaking each rule, all rules listed (0 when none), in one pass plus one id count."""
    checks = row_rules()
    repeated = repeated_ids(posts).select(F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint")).scalar()
    wide = posts.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in checks.items()]).select(
        "*", repeated.alias("repeated_post_id")
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return wide.select(F.expr(f"stack({len(RULES)}, {stack}) as (rule, rows)")).select(
        "rule", F.col("rows").cast("bigint")
    )
