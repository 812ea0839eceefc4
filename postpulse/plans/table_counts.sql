-- Row counts of the four stores and the alerts whose status is exactly 'active'.
SELECT
    (SELECT count(*) FROM posts)::BIGINT AS total_raw_data,
    (SELECT count(*) FROM trend_store)::BIGINT AS total_trends,
    (SELECT count(*) FROM keyword_log)::BIGINT AS total_keywords,
    (SELECT count(*) FROM alerts WHERE status = 'active')::BIGINT AS active_alerts
