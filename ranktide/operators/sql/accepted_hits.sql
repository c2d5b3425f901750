-- The staging rows of the snapshots of `hits` in which every kept hit is valid.
SELECT search_query, region_code, date_extract, rank, video_id, title, description,
       coalesce(views, 0) AS view_count, coalesce(likes, 0) AS like_count,
       coalesce(comments, 0) AS comment_count, published AS time_published, channel_id, channel_title
FROM ({{ranked_hits}})
QUALIFY bool_and(is_valid) OVER (PARTITION BY search_query, region_code, date_extract)
