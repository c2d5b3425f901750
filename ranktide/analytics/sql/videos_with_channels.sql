SELECT videos.*, channel_title FROM videos JOIN channels USING (channel_id)
