WITH hits AS (SELECT * FROM raw_hits)
SELECT search_query, region_code, date_extract, hit_seq, rank, video_id, channel_id FROM ({{ranked_hits}})
