WITH search_pages AS (SELECT * EXCLUDE (line_id) FROM ({{landed_pages}})),
video_details AS ({{landed_lookups}})
SELECT * FROM ({{daily_search_load}})
