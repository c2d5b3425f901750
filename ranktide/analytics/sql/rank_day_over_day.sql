SELECT search_query, region_code, date_extract, video_id, rank,
       lag(rank) OVER history AS prev_rank, lag(rank) OVER history - rank AS rank_gain,
       (date_extract - lag(date_extract) OVER history)::INT AS days_since_prev
FROM ({{entries}})
WINDOW history AS (PARTITION BY search_query, region_code, video_id ORDER BY date_extract)
