SELECT search_query, region_code, date_extract, hit_seq, video_id, NULL::VARCHAR AS description,
       NULL::VARCHAR AS view_count, NULL::VARCHAR AS like_count, NULL::VARCHAR AS comment_count
FROM ({{extracted_hits}})
WHERE coalesce(video_id, '') = ''
