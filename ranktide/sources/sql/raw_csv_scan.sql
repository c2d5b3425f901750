WITH files AS (
    SELECT *, regexp_extract_all(text, '((?:"[^"]*")+|[^",\r\n]*)(?:,|\r?\n)', 1) AS tokens
    FROM ({{archive_contents}})
    WHERE is_readable
),
fields AS (
    SELECT object_key, search_query, region_code, file_date,
           generate_subscripts(tokens, 1) - 1 AS field_no, unnest(tokens) AS token
    FROM files
),
records AS (
    SELECT object_key, (field_no // 10 - 1)::INT AS hit_seq, search_query, region_code, file_date,
           list(nullif(CASE WHEN token[1] = '"' THEN replace(token[2:-2], '""', '"') ELSE token END, '')
                ORDER BY field_no) AS f
    FROM fields
    WHERE field_no >= 10
    GROUP BY ALL
)
SELECT * EXCLUDE (f), f[1] AS date_extract, f[2] AS video_id, f[3] AS title, f[4] AS description,
       f[5] AS view_count, f[6] AS like_count, f[7] AS comment_count, f[8] AS time_published,
       f[9] AS channel_id, f[10] AS channel_title
FROM records
