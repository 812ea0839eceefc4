"""Physical-plan checks and properties that must hold for any partitioning."""

import pytest
from pyspark.sql import functions as F
from postpulse.operators import reports
from postpulse.plans import analysis, quality
from postpulse.sources.tables import read_table


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_window_filter_and_columns_reach_the_scan(spark, sf001, capsys):
    plan = plan_text(analysis.trends(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
    assert "content" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_keywords_use_top_k_and_read_only_the_score_field(spark, sf001, capsys):
    plan = plan_text(analysis.keywords(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "struct<score:bigint>" in plan


@pytest.mark.parametrize(
    "job",
    [analysis.trends, analysis.keywords, analysis.trend_summary, quality.latest_post_versions],
)
def test_no_python_in_sql_expressible_jobs(spark, sf001, capsys, job):
    plan = plan_text(job(spark, sf001), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_distributions_sum_to_post_count(spark, odd):
    posts = read_table(spark, odd, "posts")
    n = posts.count()
    assert reports.source_distribution(posts).agg(F.sum("count")).first()[0] == n
    assert reports.category_distribution(posts).agg(F.sum("count")).first()[0] == n
