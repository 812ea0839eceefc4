"""Words that trend together: frequent sets of title words."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import kept_title_tokens


def word_associations(posts: DataFrame, one_in: int = 200) -> DataFrame:
    """Every set of two or more words that at least one in ``one_in`` posts hold together.

    ``support`` is the share of all posts, and ``lift`` how many times more often the words occur together
    than they would if they were independent. Posts without a title count as posts without words.
    """
    total = posts.count()
    words = F.array_distinct(F.coalesce(kept_title_tokens(F.col("title")), F.array().cast("array<string>")))
    # The threshold is set a little low against rounding; the exact condition follows.
    model = FPGrowth(itemsCol="words", minSupport=(1 - 1e-9) / one_in).fit(posts.select(words.alias("words")))
    sets = model.freqItemsets.where(F.col("freq") * one_in >= total).select(F.sort_array("items").alias("words"), "freq")
    # At most one_in times as many words as an average title has are this frequent.
    single = F.broadcast(sets.where("size(words) = 1").select(F.col("words")[0].alias("word"), F.col("freq").alias("alone")))
    return (
        sets.where("size(words) > 1")
        .select("words", "freq", F.explode("words").alias("word"))
        .join(single, "word")
        .groupBy("words", "freq")
        .agg(F.product(F.col("alone") / total).alias("expected"))
        .select(
            "words",
            F.col("freq").alias("posts"),
            (F.col("freq") / total).alias("support"),
            (F.col("freq") / total / F.col("expected")).alias("lift"),
        )
    )
