-- Every stored trend title rendered word by word in French through the glossary.
WITH g AS (
    SELECT map_from_entries(list(struct_pack(k := term, v := translation))) AS m FROM glossary
), src AS (
    SELECT topic, CASE WHEN title IS NULL OR title = '' THEN topic ELSE title END AS text FROM trend_store
), joined AS (
    SELECT topic, text,
        array_to_string(
            list_transform(
                regexp_extract_all(lower(text), '[a-z0-9_]+|[^a-z0-9_]+'),
                lambda r: coalesce(m[r], r)
            ),
            ''
        ) AS j
    FROM src, g
)
SELECT topic,
    CASE WHEN text IS NULL THEN NULL ELSE upper(left(j, 1)) || substr(j, 2) END AS title_fr
FROM joined
