SELECT DISTINCT channel_id, channel_title FROM staged_hits ANTI JOIN channels USING (channel_id)
