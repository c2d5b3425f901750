SELECT search_query, region_code, date_extract, channel_id, channel_title,
       best_rank, n_videos, n_top, total_views
FROM ({{channel_figures}}) JOIN channels USING (channel_id)
WHERE best_rank <= 100
ORDER BY search_query, region_code, date_extract, best_rank, channel_id
