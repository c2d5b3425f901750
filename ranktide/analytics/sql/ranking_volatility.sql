WITH attention AS (
    SELECT search_query, region_code, date_extract,
           CASE WHEN rank <= 100 THEN 1 / log2(rank + 1) ELSE 0 END AS later,
           CASE WHEN prev_rank <= 100 THEN 1 / log2(prev_rank + 1) ELSE 0 END AS earlier
    FROM ({{rank_changes}})
    WHERE date_extract = prev_date + 1 AND least(rank, prev_rank) <= 100
),
searches AS (
    SELECT search_query, region_code, date_extract, sum(abs(later - earlier)) / sum(later + earlier) AS moved
    FROM attention
    GROUP BY ALL
),
regions AS (
    SELECT region_code, date_extract, count(*) AS n_searches, avg(moved) AS turnover FROM searches GROUP BY ALL
)
SELECT today.*, avg(earlier.turnover) AS usual_turnover,
       today.turnover / nullif(avg(earlier.turnover), 0) AS surge
FROM regions today
LEFT JOIN regions earlier
  ON earlier.region_code = today.region_code AND today.date_extract - earlier.date_extract BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
