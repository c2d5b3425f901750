SELECT * FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_hits)
QUALIFY row_number() OVER (PARTITION BY search_query, region_code, date_extract ORDER BY hit_seq) <= 5
