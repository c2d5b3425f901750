WITH hits AS (SELECT * FROM raw_hits)
SELECT search_query, region_code, date_extract, hit_seq,
       views AS view_count, likes AS like_count, comments AS comment_count,
       CASE WHEN views IS NULL AND t.view_count IS NOT NULL THEN 'invalid view_count: ' || t.view_count
            WHEN likes IS NULL AND t.like_count IS NOT NULL THEN 'invalid like_count: ' || t.like_count
            WHEN comments IS NULL THEN 'invalid comment_count: ' || t.comment_count END AS problem
FROM ({{typed_hits}}) t
