"""Learning jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import learning
from postpulse.operators.display import global_rank
from postpulse.session import use_utc
from postpulse.sources.tables import read_table


def category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category of every held-out post (post ids ending in hex 0 or 1)."""
    use_utc(spark)
    return learning.classify_categories(read_table(spark, tables_dir, "posts")).select("post_id", "predicted")


def trend_status_forecast(spark: SparkSession, tables_dir: str, train_fraction: float = 0.7) -> DataFrame:
    """For the later scheduled runs: will each title of the window be viral or rising next window?

    Trained on the earlier runs of the schedule, each run's titles labelled
    by the status they reach over the following window of the same length.
    """
    use_utc(spark)
    runs = read_table(spark, tables_dir, "analysis_runs")
    schedule = global_rank(runs, [F.col("as_of").asc(), F.col("run_id").asc()]).select(
        F.col("rank").cast("bigint").alias("run_order"), "run_id", "as_of", "window_hours", "min_mentions"
    )
    examples = learning.forecast_examples(read_table(spark, tables_dir, "posts"), schedule)
    return learning.forecast_status(examples, train_fraction)
