SELECT * EXCLUDE (channel_title) FROM ({{staging_load}})
