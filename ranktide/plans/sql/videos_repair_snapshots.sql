WITH damaged AS (
    SELECT search_query, region_code, date_extract
    FROM videos
    GROUP BY ALL
    HAVING count(DISTINCT video_id) < count(*)
        OR bool_or(view_count IS NULL OR like_count IS NULL OR comment_count IS NULL)
        OR list(rank ORDER BY rank) <> generate_series(1, count(*))
)
SELECT * EXCLUDE (age_days, band) REPLACE (
    row_number() OVER (PARTITION BY search_query, region_code, date_extract ORDER BY rank, video_id)::INT AS rank,
    coalesce(view_count, 0) AS view_count,
    coalesce(like_count, 0) AS like_count,
    coalesce(comment_count, 0) AS comment_count
)
FROM ({{entries}}) SEMI JOIN damaged USING (search_query, region_code, date_extract)
