-- The items of the used pages in order, with the day's earliest answered lookups.
WITH answers AS (
    SELECT date_extract, video_id, part, response.items[1] AS item
    FROM video_details
    WHERE response IS NOT NULL AND video_id <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY date_extract, video_id, part ORDER BY fetch_seq)
),
items AS (
    SELECT DISTINCT * FROM ({{page_items}}) WHERE fetch_seq IN (SELECT fetch_seq FROM ({{used_pages}}))
)
SELECT search_query, region_code, date_extract,
       (row_number() OVER (
           PARTITION BY search_query, region_code, date_extract ORDER BY page_no, item_pos
       ) - 1)::INT AS hit_seq,
       video_id, title, texts.item.snippet.description AS description,
       counts.item.statistics.viewCount AS view_count, counts.item.statistics.likeCount AS like_count,
       counts.item.statistics.commentCount AS comment_count,
       time_published, channel_id, channel_title, page_no
FROM items
LEFT JOIN (SELECT * FROM answers WHERE part = 'snippet') texts USING (date_extract, video_id)
LEFT JOIN (SELECT * FROM answers WHERE part = 'statistics') counts USING (date_extract, video_id)
