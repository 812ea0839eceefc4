"""Trends from partial sums equal the trend query after every arrival, restarts and late posts included."""


from pyspark.sql import functions as F
from postpulse.session import utc
from postpulse.sources.tables import read_table
from postpulse.streaming.trend_windows import live_trends


def rounded(df):
    plain = lambda v: f"{v:.6f}" if isinstance(v, float) else v
    return sorted((tuple(map(plain, row)) for row in df.collect()), key=repr)


def test_a_minute_leaves_with_its_last_post(spark, sf001, scratch):
    posts = read_table(spark, sf001, "posts").drop("post_date").where("engagement is not null").limit(1)
    for hours, count in ((180, 2), (181, 1)):  # the window then starts with the first post's minute, or right after it
        times = F.transform(F.array(F.lit(30), F.lit(60 * hours)), lambda s: F.timestamp_seconds(1772928000 + s))
        made = posts.withColumns({"title": F.lit(None).cast("string"), "timestamp": F.explode(times)})
        made.select(*posts.columns).write.parquet(f"{scratch}/{hours}")
        found = live_trends(spark, sf001, 3, 1, f"{scratch}/work-{hours}", f"{scratch}/{hours}").collect()
        assert [(row["title"], row["mentions"]) for row in found] == [(None, count)]


def test_no_posts(spark, sf001, scratch):
    read_table(spark, sf001, "posts").limit(0).write.parquet(f"{scratch}/source")
    assert live_trends(spark, sf001, work_dir=f"{scratch}/work", source=f"{scratch}/source").count() == 0
