"""Jobs on title words beyond the keywords of one window: momentum, associations and decaying weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import associations, decay, reports
from postpulse.session import DEFAULT_AS_OF, new_work_dir, use_utc
from postpulse.sources.tables import read_table


def keyword_momentum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rising and falling keywords between the last two runs of the keyword log."""
    use_utc(spark)
    return reports.keyword_momentum(read_table(spark, tables_dir, "keyword_log"))


def keyword_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of title words that at least 0.5% of all posts hold together."""
    return associations.word_associations(read_table(spark, tables_dir, "posts"))


def decayed_keywords(
    spark: SparkSession,
    tables_dir: str,
    as_of=DEFAULT_AS_OF,
    half_life_hours: float = 24,
    store_dir: str | None = None,
) -> DataFrame:
    """Take the folder's posts into a store of decaying word weights; every word's standing at ``as_of``.

    With ``store_dir``, the posts extend the store that earlier runs left there.
    """
    use_utc(spark)
    store_dir = store_dir or new_work_dir(spark, "word-weights")
    decay.add_posts(read_table(spark, tables_dir, "posts"), store_dir, as_of, half_life_hours)
    return decay.word_weights(spark, store_dir, as_of, half_life_hours)
