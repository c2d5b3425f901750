SELECT hit.fetch_seq, item_pos, search_query, region_code, hit.date_extract, page_no, hit.video_id,
       lookup.fetch_seq AS lookup_seq, response.items[1].statistics.viewCount AS view_count,
       response.items[1].statistics.likeCount AS like_count,
       response.items[1].statistics.commentCount AS comment_count
FROM ({{page_items}}) hit
LEFT JOIN (SELECT * FROM video_details WHERE part = 'statistics' AND response IS NOT NULL) lookup
  ON lookup.date_extract = hit.date_extract AND lookup.video_id = hit.video_id
 AND lookup.fetched_at BETWEEN hit.fetched_at AND hit.fetched_at + INTERVAL 1 HOUR
WHERE hit.video_id <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY hit.fetch_seq, item_pos ORDER BY lookup.fetched_at, lookup.fetch_seq)
