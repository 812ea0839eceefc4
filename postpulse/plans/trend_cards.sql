-- Display lines of the 10 highest-scoring stored trends.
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
