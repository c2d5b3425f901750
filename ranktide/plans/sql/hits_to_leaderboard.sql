WITH ranked AS ({{staging_load}}),
titles AS (
    SELECT channel_id, first(channel_title ORDER BY date_extract, search_query, region_code, rank) AS title
    FROM ranked
    GROUP BY channel_id
)
SELECT search_query, region_code, date_extract, channel_id, titles.title AS channel_title,
       min(rank) AS best_rank, count(*) AS n_videos, count(*) FILTER (rank <= 100) AS n_top,
       sum(view_count)::BIGINT AS total_views
FROM ranked JOIN titles USING (channel_id)
GROUP BY ALL
HAVING best_rank <= 100
ORDER BY search_query, region_code, date_extract, best_rank
