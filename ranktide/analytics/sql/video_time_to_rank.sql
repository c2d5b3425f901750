SELECT search_query, region_code, video_id, max(time_published)::DATE AS date_published,
       (min(date_extract) - date_published)::INT AS days_to_listing,
       (min(date_extract) FILTER (rank <= 10) - date_published)::INT AS days_to_top, min(rank) AS best_rank
FROM (SELECT *, min(date_extract) OVER (PARTITION BY search_query, region_code) AS tracked_since FROM videos)
GROUP BY search_query, region_code, video_id, tracked_since
HAVING date_published >= tracked_since
