SELECT search_query, region_code, date_extract, channel_id, min(rank) AS best_rank,
       first(video_id ORDER BY rank, video_id) AS best_video_id
FROM ({{entries}})
GROUP BY ALL
