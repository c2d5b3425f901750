SELECT search_query, region_code, date_extract, hit_seq, video_id, view_count, like_count, comment_count
FROM ({{extracted_hits}})
