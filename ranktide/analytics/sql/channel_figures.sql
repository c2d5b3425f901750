-- Each channel's figures in each snapshot.
SELECT search_query, region_code, date_extract, channel_id, min(rank) AS best_rank,
       count(*) AS n_videos, count(*) FILTER (rank <= 100) AS n_top,
       coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM ({{entries}})
GROUP BY ALL
