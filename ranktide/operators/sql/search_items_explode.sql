SELECT fetch_seq, search_query, region_code, date_extract, page_no, item_pos, video_id FROM ({{page_items}})
