SELECT search_query, region_code, date_extract, attribute, count(value) AS n,
       CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT rank) FILTER (value IS NOT NULL) > 1
            THEN corr(rank, value) END AS correlation
FROM ({{entry_attributes}})
GROUP BY ALL
