WITH cells AS (
    SELECT (search_query, region_code, date_extract) AS snapshot,
           unnest(['date_extract', 'video_id', 'title', 'description', 'view_count', 'like_count',
                   'comment_count', 'time_published', 'channel_id', 'channel_title']) AS column_name,
           unnest([date_extract::VARCHAR, video_id, title, description, view_count, like_count,
                   comment_count, time_published, channel_id, channel_title]) AS value
    FROM raw_hits
)
SELECT column_name, column_name IN ('date_extract', 'video_id', 'channel_id') AS required,
       count(*) FILTER (value IS NULL) AS n_null, count(*) FILTER (value = '') AS n_empty,
       count(DISTINCT snapshot) FILTER (value IS NULL) AS n_snapshots,
       NOT (required AND n_null > 0) AS passed
FROM cells
GROUP BY column_name
