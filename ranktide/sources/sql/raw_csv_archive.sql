SELECT search_query, region_code, date_extract,
       'search_extract_' || strftime(date_extract, '%Y-%m-%d') || '.csv' AS archive_name,
       (row_number() OVER (PARTITION BY search_query, region_code, date_extract ORDER BY hit_seq) - 1)::INT
           AS record_no,
       nullif(video_id, '') AS video_id, nullif(title, '') AS title, nullif(description, '') AS description,
       nullif(view_count, '') AS view_count, nullif(like_count, '') AS like_count,
       nullif(comment_count, '') AS comment_count, nullif(time_published, '') AS time_published,
       nullif(channel_id, '') AS channel_id, nullif(channel_title, '') AS channel_title
FROM (SELECT DISTINCT * FROM raw_hits)
