SELECT search_query, region_code, date_extract, band, count(*) AS n_videos,
       median(view_count::DOUBLE) AS median_views, median(age_days::DOUBLE) AS median_age_days,
       sum(like_count) FILTER (like_count > 0 AND view_count > 0)
           / sum(view_count) FILTER (like_count > 0 AND view_count > 0) AS likes_per_view
FROM ({{entries}})
GROUP BY ALL
