SELECT search_query, region_code, channel_id, count(DISTINCT (date_extract, video_id)) AS n_places,
       count(DISTINCT date_extract) AS n_days, min(rank) AS best_rank,
       min(date_extract) AS first_date, max(date_extract) AS last_date
FROM videos
WHERE rank <= 100
GROUP BY ALL
