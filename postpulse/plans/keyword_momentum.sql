-- Change of every keyword's frequency between the last two runs of the log.
WITH stamps AS (
    SELECT ts, lag(ts) OVER (ORDER BY ts) AS prev FROM (SELECT DISTINCT "timestamp" AS ts FROM keyword_log)
), starts AS (
    SELECT ts, row_number() OVER (ORDER BY ts DESC) AS back FROM stamps
    WHERE prev IS NULL OR epoch_us(ts) - epoch_us(prev) >= 1000000
), rows AS (
    SELECT keyword, frequency, "timestamp" >= (SELECT ts FROM starts WHERE back = 1) AS latest
    FROM keyword_log
    WHERE "timestamp" >= (SELECT min(ts) FROM starts WHERE back <= 2)
), sides AS (
    SELECT keyword,
        coalesce(max(frequency) FILTER (WHERE latest), 0)::BIGINT AS frequency,
        coalesce(max(frequency) FILTER (WHERE NOT latest), 0)::BIGINT AS previous_frequency
    FROM rows
    GROUP BY keyword
)
SELECT *, frequency - previous_frequency AS change FROM sides ORDER BY change DESC, keyword ASC
