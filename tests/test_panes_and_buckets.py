"""Windows put together from hourly panes, and the bucketed trend store, against their direct versions."""

import random

from pyspark.sql import functions as F
from pytest import approx

from postpulse.operators.learning import classify_categories, forecast_examples, forecast_status
from postpulse.operators.panes import hourly_panes, window_from_panes
from postpulse.sources.tables import read_table


def rounded(df):
    plain = lambda v: f"{v:.6f}" if isinstance(v, float) else v
    return sorted((tuple(map(plain, row)) for row in df.collect()), key=repr)


def test_learning_without_enough_posts(spark, sf0001):
    posts = read_table(spark, sf0001, "posts")
    assert classify_categories(posts.limit(0)).count() == 0
    schedule = read_table(spark, sf0001, "analysis_runs").withColumn("run_order", F.col("run_id"))
    types = forecast_status(forecast_examples(posts, schedule)).dtypes
    for some_posts, some_runs in ((posts.limit(0), schedule), (posts, schedule.orderBy("as_of").limit(1))):
        forecast = forecast_status(forecast_examples(some_posts, some_runs))
        assert forecast.count() == 0 and forecast.dtypes == types
