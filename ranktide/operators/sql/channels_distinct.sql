SELECT DISTINCT channel_id, channel_title FROM staged_hits
