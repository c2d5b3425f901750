WITH positions AS (
    SELECT search_query, region_code, date_extract, attribute,
           CASE WHEN value IS NOT NULL THEN (rank() OVER by_rank + count(*) OVER by_rank) / 2 END AS x,
           CASE WHEN value IS NOT NULL THEN (rank() OVER by_value + count(*) OVER by_value) / 2 END AS y
    FROM ({{entry_attributes}})
    WINDOW known AS (PARTITION BY search_query, region_code, date_extract, attribute, value IS NULL),
           by_rank AS (known ORDER BY rank),
           by_value AS (known ORDER BY value)
)
SELECT search_query, region_code, date_extract, attribute, count(y) AS n,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM positions
GROUP BY ALL
