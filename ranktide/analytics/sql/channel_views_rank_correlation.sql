SELECT search_query, region_code, date_extract, count(*) AS n,
       CASE WHEN count(DISTINCT best_rank) > 1 AND count(DISTINCT total_views) > 1
            THEN corr(best_rank, total_views) END AS correlation
FROM ({{channel_figures}})
GROUP BY ALL
