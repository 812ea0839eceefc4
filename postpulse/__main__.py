"""Run one job over a folder of tables from the command line.

    python -m postpulse trends /data/tables --as_of 2026-03-14T18:00:00Z --window_hours 24
    python -m postpulse timeline /data/tables --out /shared/reports/timeline

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet. Parameters are passed as ``--name value`` and parsed as
numbers when they look like numbers.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postpulse.plans import (
    analysis,
    dashboard,
    display,
    history,
    ingest,
    learning,
    quality,
    reports,
    runs,
    sketches,
    stores,
    words,
)
from postpulse.session import configure
from postpulse.streaming import jobs as streams
from postpulse.streaming import trend_windows

JOBS = {
    "trends": analysis.trends,
    "keywords": analysis.keywords,
    "replay_trends": analysis.replay_trends,
    "topic_summary": analysis.topic_summary,
    "topic_velocity": analysis.topic_velocity,
    "keyword_tokens": analysis.keyword_tokens,
    "flatten_engagement": analysis.flatten_engagement,
    "recent_posts": analysis.recent_posts,
    "trend_summary": analysis.trend_summary,
    "timeline": reports.timeline,
    "source_distribution": reports.source_distribution,
    "category_distribution": reports.category_distribution,
    "source_category_matrix": reports.source_category_matrix,
    "table_counts": reports.table_counts,
    "dashboard_stats": reports.dashboard_stats,
    "active_trends": reports.active_trends,
    "top_trends": reports.top_trends,
    "top_keywords": reports.top_keywords,
    "run_keywords": reports.run_keywords,
    "analysis_run": runs.analysis_run,
    "upsert_trends": runs.upsert_trends,
    "append_keywords": runs.append_keywords,
    "backfill_analysis_runs": runs.backfill_analysis_runs,
    "translate_titles": display.translate_titles,
    "trend_cards": display.trend_cards,
    "stats_cards": display.stats_cards,
    "keyword_tags": display.keyword_tags,
    "trending_feed": display.trending_feed,
    "keywords_feed": display.keywords_feed,
    "dashboard_snapshot": dashboard.dashboard_snapshot,
    "load_post_documents": ingest.load_post_documents,
    "ingest_post_documents": ingest.ingest_post_documents,
    "generate_posts": stores.generate_posts,
    "clear_tables": stores.clear_tables,
    "dedupe_posts": quality.dedupe_posts,
    "latest_post_versions": quality.latest_post_versions,
    "validate_posts": quality.validate_posts,
    "approx_keyword_counts": sketches.approx_keyword_counts,
    "approx_top_titles": sketches.approx_top_titles,
    "category_classifier": learning.category_classifier,
    "trend_status_forecast": learning.trend_status_forecast,
    "trend_alerts": history.trend_alerts,
    "late_post_corrections": history.late_post_corrections,
    "trend_bursts": history.trend_bursts,
    "recover_rejected_posts": ingest.recover_rejected_posts,
    "keyword_momentum": words.keyword_momentum,
    "keyword_associations": words.keyword_associations,
    "decayed_keywords": words.decayed_keywords,
    "trends_from_panes": analysis.trends_from_panes,
    "upsert_trend_buckets": runs.upsert_trend_buckets,
    "live_trends": trend_windows.live_trends,
    "stream_timeline": streams.stream_timeline,
    "stream_sources": streams.stream_sources,
    "stream_categories": streams.stream_categories,
    "stream_trends": streams.stream_trends,
    "stream_ingest_documents": streams.stream_ingest_documents,
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postpulse", description="Run one postpulse job over a tables folder.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the whole result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    known, extra = parser.parse_known_args(argv)
    if len(extra) % 2:
        parser.error("parameters come as --name value pairs")
    params = {extra[i].lstrip("-"): _value(extra[i + 1]) for i in range(0, len(extra), 2)}
    builder = SparkSession.builder.appName(f"postpulse-{known.job}").config("spark.ui.enabled", "false")
    spark = configure(builder.getOrCreate())
    result = JOBS[known.job](spark, known.tables_dir, **params)
    if known.out:
        result.write.mode("errorifexists").parquet(known.out)
    else:
        result.show(known.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
