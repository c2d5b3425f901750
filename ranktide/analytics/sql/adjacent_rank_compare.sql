SELECT search_query, region_code, date_extract, rank, video_id,
       view_count - lag(view_count) OVER result AS views_diff,
       age_days - lag(age_days) OVER result AS age_days_diff
FROM ({{entries}})
WINDOW result AS (PARTITION BY search_query, region_code, date_extract ORDER BY rank, video_id)
