-- Dashboard counters at 2026-03-15 00:00 UTC.
SELECT
    (SELECT count(*) FROM posts)::BIGINT AS total_documents,
    (SELECT count(*) FROM trend_store)::BIGINT AS total_trends,
    (SELECT count(*) FROM trend_store
      WHERE status IN ('viral', 'rising') AND detected_at >= TIMESTAMPTZ '2026-03-14 00:00:00+00')::BIGINT AS active_trends,
    (SELECT count(*) FROM posts WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 23:00:00+00')::BIGINT AS recent_data,
    (SELECT count(*) FROM keyword_log)::BIGINT AS keywords_count,
    TIMESTAMPTZ '2026-03-15 00:00:00+00' AS last_update
