SELECT search_query, region_code, date_extract, video_id,
       CASE WHEN rank <= 10 THEN 'jump' ELSE 'drop' END AS alert, rank, prev_rank
FROM ({{rank_changes}})
WHERE date_extract = prev_date + 1 AND (rank <= 10) <> (prev_rank <= 10)
