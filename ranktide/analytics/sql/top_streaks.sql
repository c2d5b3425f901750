WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY search_query, region_code ORDER BY date_extract DESC) AS age
    FROM ({{entries}})
),
islands AS (
    SELECT *, age - row_number() OVER (PARTITION BY search_query, region_code, video_id ORDER BY age) AS island
    FROM numbered
    WHERE rank <= 100
)
SELECT search_query, region_code, video_id, min(date_extract) AS first_date, max(date_extract) AS last_date,
       count(*) AS n_snapshots, min(rank) AS best_rank, min(age) = 1 AS ongoing
FROM islands
GROUP BY search_query, region_code, video_id, island
