WITH hits AS (
    SELECT * FROM raw_hits
    QUALIFY date_extract = max(date_extract) OVER (PARTITION BY search_query, region_code)
)
SELECT search_query, region_code, date_extract, rank, video_id, title, channel_id, channel_title
FROM ({{ranked_hits}})
WHERE rank <= 100
