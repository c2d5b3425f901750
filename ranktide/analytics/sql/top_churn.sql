SELECT search_query, region_code, date_extract, video_id, prev_date,
       CASE WHEN rank <= 100 THEN 'entered' ELSE 'left' END AS movement, rank, prev_rank
FROM ({{rank_changes}})
WHERE coalesce(rank <= 100, false) <> coalesce(prev_rank <= 100, false)
