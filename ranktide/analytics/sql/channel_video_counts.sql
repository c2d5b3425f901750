SELECT * EXCLUDE (best_rank, total_views) FROM ({{channel_figures}})
