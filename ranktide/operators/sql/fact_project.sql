SELECT * EXCLUDE (channel_title) FROM staged_hits
