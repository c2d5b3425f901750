-- Every pair of searches whose tops ever shared a video, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY search_query, region_code) AS size
    FROM (SELECT DISTINCT search_query, region_code, video_id FROM videos WHERE rank <= 100)
)
SELECT a.search_query AS query_a, a.region_code AS region_a,
       b.search_query AS query_b, b.region_code AS region_b,
       count(*) AS n_common, any_value(a.size + b.size) - count(*) AS n_either
FROM members a JOIN members b USING (video_id)
WHERE (a.search_query, a.region_code) < (b.search_query, b.region_code)
GROUP BY 1, 2, 3, 4
