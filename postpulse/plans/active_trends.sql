-- Stored viral or rising trends detected in the 24 hours before 2026-03-15 00:00 UTC or later.
SELECT topic, status, trend_score, detected_at
FROM trend_store
WHERE status IN ('viral', 'rising') AND detected_at >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
