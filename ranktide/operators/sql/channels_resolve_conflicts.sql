SELECT channel_id, first(channel_title ORDER BY date_extract, search_query, region_code, rank) AS channel_title
FROM staged_hits
GROUP BY channel_id
