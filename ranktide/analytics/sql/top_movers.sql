SELECT search_query, region_code, date_extract,
       CASE WHEN rank < prev_rank THEN 'up' ELSE 'down' END AS direction,
       row_number() OVER (
           PARTITION BY search_query, region_code, date_extract, rank < prev_rank
           ORDER BY abs(prev_rank - rank) DESC, rank, video_id
       )::INT AS place,
       video_id, prev_date, rank, prev_rank, prev_rank - rank AS rank_gain
FROM ({{rank_changes}})
WHERE rank <> prev_rank
QUALIFY place <= 10
