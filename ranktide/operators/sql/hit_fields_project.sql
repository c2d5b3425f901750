SELECT fetch_seq, item_pos, video_id, title, time_published, channel_id, channel_title FROM ({{page_items}})
