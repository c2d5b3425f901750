WITH RECURSIVE pairs AS (SELECT * FROM ({{search_pairs}}) WHERE 10 * n_common >= n_either),
links AS (
    SELECT [query_a, region_a] AS a, [query_b, region_b] AS b FROM pairs
    UNION ALL SELECT [query_b, region_b], [query_a, region_a] FROM pairs
),
reach AS (
    SELECT DISTINCT [search_query, region_code] AS origin, [search_query, region_code] AS reached FROM videos
    UNION SELECT origin, b FROM reach JOIN links ON a = reached
)
SELECT origin[1] AS search_query, origin[2] AS region_code, min(reached)[1] AS group_query,
       min(reached)[2] AS group_region, count(*) AS group_size
FROM reach
GROUP BY origin
