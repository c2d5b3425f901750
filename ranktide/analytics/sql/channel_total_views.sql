SELECT * EXCLUDE (best_rank, n_videos, n_top) FROM ({{channel_figures}})
