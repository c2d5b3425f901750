SELECT search_query, region_code, date_extract, video_id, rank, time_published, age_days
FROM ({{entries}})
