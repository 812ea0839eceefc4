-- Per-batch outcome of ingesting the raw documents into a posts table that already holds posts.
WITH d AS (
    SELECT doc_id, batch_id, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS j
    FROM post_docs
), typed AS (
    SELECT doc_id, batch_id, j,
        json_type(j, '$.timestamp') AS ts_kind,
        json_type(j, '$.timestamp."$date"') AS ts_date_kind,
        json_type(j, '$.collected_at') AS ca_kind,
        json_type(j, '$.collected_at."$date"') AS ca_date_kind,
        json_type(j, '$.engagement') AS e_kind,
        json_type(j, '$.engagement.score') AS s_kind,
        json_type(j, '$.engagement.upvote_ratio') AS r_kind,
        json_type(j, '$.engagement.num_comments') AS c_kind
    FROM d
), parsed AS (
    SELECT
        doc_id, batch_id, j IS NOT NULL AS is_object,
        coalesce(json_extract_string(j, '$._id."$oid"'),
                 CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END) AS post_id,
        json_extract_string(j, '$.source') AS source,
        json_extract_string(j, '$.subreddit') AS subreddit,
        json_extract_string(j, '$.title') AS title,
        json_extract_string(j, '$.content') AS content,
        json_extract_string(j, '$.url') AS url,
        json_extract_string(j, '$.author') AS author,
        CASE
            WHEN ts_kind = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ)
            WHEN ts_kind IN ('UBIGINT', 'BIGINT') THEN make_timestamp(json_extract_string(j, '$.timestamp')::BIGINT * 1000)::TIMESTAMPTZ
            WHEN ts_date_kind = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.timestamp."$date"') AS TIMESTAMPTZ)
            WHEN ts_date_kind IN ('UBIGINT', 'BIGINT') THEN make_timestamp(json_extract_string(j, '$.timestamp."$date"')::BIGINT * 1000)::TIMESTAMPTZ
        END AS "timestamp",
        CASE WHEN e_kind = 'OBJECT' THEN struct_pack(
            score := CASE WHEN s_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                          THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(j, '$.engagement.score')) AS DECIMAL(38, 9))) AS BIGINT) END,
            upvote_ratio := CASE WHEN r_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                                 THEN TRY_CAST(trim(json_extract_string(j, '$.engagement.upvote_ratio')) AS DOUBLE) END,
            num_comments := CASE WHEN c_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                                 THEN TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(j, '$.engagement.num_comments')) AS DECIMAL(38, 9))) AS BIGINT) END
        ) END AS engagement,
        json_extract_string(j, '$.category') AS category,
        CASE
            WHEN ca_kind = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.collected_at') AS TIMESTAMPTZ)
            WHEN ca_kind IN ('UBIGINT', 'BIGINT') THEN make_timestamp(json_extract_string(j, '$.collected_at')::BIGINT * 1000)::TIMESTAMPTZ
            WHEN ca_date_kind = 'VARCHAR' THEN TRY_CAST(json_extract_string(j, '$.collected_at."$date"') AS TIMESTAMPTZ)
            WHEN ca_date_kind IN ('UBIGINT', 'BIGINT') THEN make_timestamp(json_extract_string(j, '$.collected_at."$date"')::BIGINT * 1000)::TIMESTAMPTZ
        END AS collected_at
    FROM typed
), firsts AS (
    SELECT post_id, min(doc_id) AS first_doc FROM parsed WHERE is_object AND post_id IS NOT NULL GROUP BY post_id
), stored AS (
    SELECT DISTINCT post_id FROM posts
), classified AS (
    SELECT p.batch_id,
        CASE WHEN NOT p.is_object THEN 'malformed'
             WHEN p.post_id IS NULL THEN 'no_id'
             WHEN p."timestamp" IS NULL THEN 'bad_timestamp'
             WHEN s.post_id IS NOT NULL OR p.doc_id > f.first_doc THEN 'duplicate'
        END AS reason
    FROM parsed p
    LEFT JOIN firsts f ON p.post_id = f.post_id
    LEFT JOIN stored s ON p.post_id = s.post_id
)
SELECT batch_id, count(*)::BIGINT AS docs,
    count(*) FILTER (WHERE reason IS NULL)::BIGINT AS appended,
    count(*) FILTER (WHERE reason = 'malformed')::BIGINT AS malformed,
    count(*) FILTER (WHERE reason = 'no_id')::BIGINT AS no_id,
    count(*) FILTER (WHERE reason = 'bad_timestamp')::BIGINT AS bad_timestamp,
    count(*) FILTER (WHERE reason = 'duplicate')::BIGINT AS duplicate
FROM classified
GROUP BY batch_id
ORDER BY batch_id
