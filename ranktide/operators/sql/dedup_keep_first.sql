SELECT * FROM ({{drop_null_keys}})
QUALIFY 1 = row_number() OVER (PARTITION BY search_query, region_code, date_extract, video_id ORDER BY hit_seq)
