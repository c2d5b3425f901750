SELECT search_query, region_code, date_extract, criterion, channel_id,
       best_rank, n_videos, n_top, total_views
FROM (
    SELECT *, unnest(['most_views', 'most_top_videos', 'first_result']) AS criterion,
           unnest([total_views, n_top, -best_rank]) AS score
    FROM ({{channel_figures}})
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY search_query, region_code, date_extract, criterion
    ORDER BY score DESC, best_rank, channel_id
)
