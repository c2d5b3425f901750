WITH search_pages AS (SELECT *, response.nextPageToken AS next_page_token FROM ({{landed_pages}}))
SELECT line_id, item_pos, fetch_seq, search_query, region_code, date_extract, page_no, next_page_token,
       video_id, title, time_published, channel_id, channel_title
FROM ({{page_items}})
