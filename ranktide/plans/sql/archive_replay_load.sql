WITH loaded AS (
    SELECT object_key, search_query, region_code, date_extract, rank, video_id, title, description,
           coalesce(views, 0) AS view_count, coalesce(likes, 0) AS like_count,
           coalesce(comments, 0) AS comment_count, published AS time_published, channel_id, channel_title
    FROM ({{ranked_records}})
    QUALIFY bool_and(is_valid AND date_extract IS NOT NULL) OVER (PARTITION BY object_key)
)
SELECT * FROM ({{titled_facts}})
