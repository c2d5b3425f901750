SELECT region_code, isodow(published)::INT AS publish_weekday, hour(published)::INT AS publish_hour,
       count(*) AS n_videos, count(*) FILTER (best_rank <= 10) AS n_top, avg(best_rank) AS mean_best_rank
FROM (
    SELECT region_code, video_id, min(rank) AS best_rank, max(time_published) AS published
    FROM videos GROUP BY ALL
)
WHERE published IS NOT NULL
GROUP BY ALL
