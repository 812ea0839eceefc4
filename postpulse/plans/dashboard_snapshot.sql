-- The six dashboard datasets at 2026-03-15 00:00 UTC as (dataset, item, JSON payload) rows.
WITH stats AS (
    WITH c AS (
        SELECT
            (SELECT count(*) FROM trend_store) AS total_trends,
            (SELECT count(*) FROM trend_store
              WHERE status IN ('viral', 'rising') AND detected_at >= TIMESTAMPTZ '2026-03-14 00:00:00+00') AS active_trends,
            (SELECT count(*) FROM posts) AS total_documents,
            (SELECT count(*) FROM posts WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 23:00:00+00') AS recent_data
    )
    SELECT
        CASE WHEN total_trends >= 1000000 THEN CAST(round((total_trends / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN total_trends >= 1000 THEN CAST(round((total_trends / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (total_trends)::BIGINT::VARCHAR END AS total_trends,
        CASE WHEN active_trends >= 1000000 THEN CAST(round((active_trends / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN active_trends >= 1000 THEN CAST(round((active_trends / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (active_trends)::BIGINT::VARCHAR END AS active_trends,
        CASE WHEN total_documents >= 1000000 THEN CAST(round((total_documents / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN total_documents >= 1000 THEN CAST(round((total_documents / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (total_documents)::BIGINT::VARCHAR END AS total_documents,
        CASE WHEN recent_data >= 1000000 THEN CAST(round((recent_data / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN recent_data >= 1000 THEN CAST(round((recent_data / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (recent_data)::BIGINT::VARCHAR END AS recent_data,
        strftime(TIMESTAMPTZ '2026-03-15 00:00:00+00' AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M') AS last_update
    FROM c
), cards AS (
    WITH g AS (
        SELECT map_from_entries(list(struct_pack(k := term, v := translation))) AS m FROM glossary
    ), top AS (
        SELECT *,
            row_number() OVER (ORDER BY CASE WHEN lower(trend_score::VARCHAR) IN ('nan', '-nan') THEN NULL ELSE trend_score END DESC NULLS LAST,
                                        topic ASC NULLS LAST)::INTEGER AS rank
        FROM trend_store
    ), clean AS (
        SELECT rank, status,
            CASE WHEN title IS NULL OR title = '' THEN topic ELSE title END AS text,
            CASE WHEN trend_score IS NULL OR lower(trend_score::VARCHAR) IN ('nan', '-nan') OR lower(trend_score::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE trend_score END AS score,
            coalesce(mentions, 0) AS mentions,
            coalesce(total_score, 0) AS total_score,
            CASE WHEN velocity IS NULL OR lower(velocity::VARCHAR) IN ('nan', '-nan') OR lower(velocity::VARCHAR) IN ('inf', '-inf', 'infinity', '-infinity') THEN 0.0 ELSE velocity END AS velocity
        FROM top
        WHERE rank <= 10
    ), translated AS (
        SELECT clean.*,
            array_to_string(list_transform(regexp_extract_all(lower(text), '[a-z0-9_]+|[^a-z0-9_]+'),
                                           lambda r: coalesce(m[r], r)), '') AS j
        FROM clean, g
    )
    SELECT rank,
        CASE WHEN text IS NULL THEN NULL ELSE upper(left(j, 1)) || substr(j, 2) END AS title_fr,
        CASE status WHEN 'rising' THEN 'en hausse' WHEN 'emerging' THEN 'émergent' ELSE status END AS status_label,
        CASE status WHEN 'rising' THEN 'en-hausse' WHEN 'emerging' THEN 'emergent' ELSE status END AS status_slug,
        CASE WHEN score = 0 THEN 'N/A' ELSE CAST(round(score::DECIMAL(38, 20), 2) AS DECIMAL(38, 2))::VARCHAR END AS score_text,
        mentions::VARCHAR AS mentions_text,
        CASE WHEN total_score >= 1000000 THEN CAST(round((total_score / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN total_score >= 1000 THEN CAST(round((total_score / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (total_score)::BIGINT::VARCHAR END AS interactions_text,
        CASE WHEN velocity = 0 THEN NULL ELSE CAST(round(velocity::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || '/h' END AS velocity_text
    FROM translated
), tags AS (
    WITH ranked AS (
        SELECT keyword, frequency,
            row_number() OVER (ORDER BY frequency DESC, keyword ASC NULLS LAST, "timestamp" DESC)::INTEGER AS rank
        FROM keyword_log
    )
    SELECT rank, keyword,
        CASE WHEN frequency >= 1000000 THEN CAST(round((frequency / 1000000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'M'
             WHEN frequency >= 1000 THEN CAST(round((frequency / 1000.0)::DOUBLE::DECIMAL(38, 20), 1) AS DECIMAL(38, 1))::VARCHAR || 'K'
             ELSE (frequency)::BIGINT::VARCHAR END AS frequency_text
    FROM ranked
    WHERE rank <= 30
), hours AS (
    SELECT strftime(date_trunc('hour', "timestamp" AT TIME ZONE 'UTC'), '%Y-%m-%d %H:00') AS hour,
        count(*)::BIGINT AS count,
        coalesce(sum(engagement.score), 0)::BIGINT AS total_score
    FROM posts
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-14 00:00:00+00'
    GROUP BY 1

), sources AS (
    SELECT source, count(*)::BIGINT AS count, coalesce(sum(engagement.score), 0)::BIGINT AS total_engagement
    FROM posts
    GROUP BY source
), categories AS (
    SELECT category, count(*)::BIGINT AS count
    FROM posts
    GROUP BY category

)
SELECT 'stats' AS dataset, 1 AS item,
    json_object('total_trends', total_trends, 'active_trends', active_trends, 'total_documents', total_documents,
                'recent_data', recent_data, 'last_update', last_update)::VARCHAR AS payload
FROM stats
UNION ALL
SELECT 'trends', rank, json_object('rank', rank, 'title_fr', title_fr, 'status_label', status_label,
    'status_slug', status_slug, 'score_text', score_text, 'mentions_text', mentions_text,
    'interactions_text', interactions_text, 'velocity_text', velocity_text)::VARCHAR
FROM cards
UNION ALL
SELECT 'keywords', rank, json_object('rank', rank, 'keyword', keyword, 'frequency_text', frequency_text)::VARCHAR
FROM tags
UNION ALL
SELECT 'timeline', row_number() OVER (ORDER BY hour)::INTEGER,
    json_object('hour', hour, 'count', count, 'total_score', total_score)::VARCHAR
FROM hours
UNION ALL
SELECT 'sources', row_number() OVER (ORDER BY count DESC, source ASC NULLS LAST)::INTEGER,
    json_object('source', source, 'count', count, 'total_engagement', total_engagement)::VARCHAR
FROM sources
UNION ALL
SELECT 'categories', row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST)::INTEGER,
    json_object('category', category, 'count', count)::VARCHAR
FROM categories
