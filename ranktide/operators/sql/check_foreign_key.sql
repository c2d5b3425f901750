SELECT source_table, search_query, region_code, date_extract, rank, video_id, channel_id, count(*) AS n_rows
FROM (
    SELECT 'videos' AS source_table, * FROM videos
    UNION ALL SELECT 'staged_hits', * EXCLUDE (channel_title) FROM staged_hits
) ANTI JOIN channels USING (channel_id)
GROUP BY ALL
