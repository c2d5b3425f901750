-- One row per snapshot and video: its best rank and the greatest value of each other column.
SELECT search_query, region_code, date_extract, min(rank) AS rank, video_id,
       max(title) AS title, max(description) AS description, max(view_count) AS view_count,
       max(like_count) AS like_count, max(comment_count) AS comment_count,
       max(time_published) AS time_published, max(channel_id) AS channel_id,
       (date_extract - max(time_published)::DATE)::INT AS age_days,
       CASE WHEN min(rank) <= 10 THEN '1-10' WHEN min(rank) <= 50 THEN '11-50'
            WHEN min(rank) <= 100 THEN '51-100' ELSE '101+' END AS band
FROM videos
GROUP BY search_query, region_code, date_extract, video_id
