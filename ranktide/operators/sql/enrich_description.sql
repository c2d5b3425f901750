SELECT search_query, region_code, date_extract, hit_seq, video_id, description FROM ({{extracted_hits}})
