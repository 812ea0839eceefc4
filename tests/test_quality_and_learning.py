"""Data-quality outputs and held-out accuracy of the category classifier."""

from pyspark.sql import functions as F

from postpulse.operators import learning, quality
from postpulse.plans import quality as quality_jobs
from postpulse.sources.tables import read_table


def test_quarantine_holds_each_breaking_row_per_rule(spark, odd, scratch):
    counts = {r["rule"]: r["rows"] for r in quality_jobs.validate_posts(spark, odd, f"{scratch}/q").collect()}
    assert set(counts) == set(quality.RULES)
    stored = spark.read.parquet(f"{scratch}/q")
    posts = read_table(spark, odd, "posts")
    assert stored.where("rule = 'null_title'").count() == posts.where("title is null").count()
    repeated = posts.groupBy("post_id").count().where("count > 1").agg(F.sum("count")).first()[0] or 0
    assert counts["repeated_post_id"] == repeated
    assert stored.select(*posts.columns).subtract(posts).count() == 0


def test_dedupe_snapshot_is_partitioned_by_post_date(spark, odd, scratch):
    out = quality_jobs.dedupe_posts(spark, odd, f"{scratch}/d")
    assert out.count() == read_table(spark, odd, "posts").select("post_id").distinct().count()
    assert "post_date" in spark.read.parquet(f"{scratch}/d").columns


def test_category_classifier_beats_majority_on_held_out_posts(spark, sf001):
    predicted = learning.classify_categories(read_table(spark, sf001, "posts")).cache()
    n = predicted.count()
    accuracy = predicted.where(F.col("predicted") == F.col("label")).count() / n
    majority = predicted.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert accuracy >= 0.85 and accuracy >= majority + 0.3
    held_out = learning.labelled_posts(read_table(spark, sf001, "posts")).where("held_out").count()
    assert n == held_out


def test_trend_status_forecast_beats_the_base_rate(spark, sf001):
    from postpulse.plans import learning as learning_jobs

    scored = learning_jobs.trend_status_forecast(spark, sf001).where("actual is not null").cache()
    n = scored.count()
    assert n > 0
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    positives = scored.where("actual").count()
    flagged = scored.where("predicted")
    hits = flagged.where("actual").count()
    # Titles flagged as about to trend are right more often than a random pick would be.
    assert flagged.count() > 0 and hits / flagged.count() > positives / n


def test_dashboard_stays_whole_when_a_write_stops(spark, sf0001, scratch, monkeypatch):
    import pytest

    from postpulse.plans import dashboard

    before = {tuple(r) for r in dashboard.dashboard_snapshot(spark, sf0001, out_dir=scratch).collect()}

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(dashboard, "record_current", stop)
    with pytest.raises(RuntimeError):
        dashboard.dashboard_snapshot(spark, sf0001, "2026-03-10T00:00:00Z", scratch)
    assert {tuple(r) for r in dashboard.read_snapshot(spark, scratch).collect()} == before
