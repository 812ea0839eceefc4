-- Keyword rows of the latest run: the chain of log timestamps less than one second apart that holds the latest one.
WITH stamps AS (
    SELECT DISTINCT "timestamp" AS ts FROM keyword_log
), linked AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM stamps
), starts AS (
    SELECT ts FROM linked WHERE prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 1000000
), target AS (
    SELECT max("timestamp") AS t FROM keyword_log
), bounds AS (
    SELECT (SELECT max(ts) FROM starts, target WHERE ts <= t) AS lo,
           (SELECT min(ts) FROM starts, target WHERE ts > t) AS hi
)
SELECT keyword, frequency, total_engagement, "timestamp"
FROM keyword_log, bounds
WHERE "timestamp" >= lo AND (hi IS NULL OR "timestamp" < hi)
ORDER BY frequency DESC, keyword ASC
