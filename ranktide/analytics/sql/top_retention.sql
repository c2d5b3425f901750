WITH top AS (SELECT * FROM ({{entries}}) WHERE rank <= 100),
snapshots AS (
    SELECT DISTINCT search_query, region_code, date_extract,
           min(date_extract) OVER (PARTITION BY search_query, region_code) AS first_date
    FROM videos
),
arrivals AS (SELECT search_query, region_code, video_id, min(date_extract) AS cohort_date FROM top GROUP BY ALL)
SELECT cohort_date, (date_extract - cohort_date)::INT AS days_after, count(*) AS n_observed,
       count(rank) AS n_retained, count(rank) / count(*) AS retention
FROM arrivals
JOIN snapshots USING (search_query, region_code)
LEFT JOIN top USING (search_query, region_code, date_extract, video_id)
WHERE cohort_date > first_date AND date_extract >= cohort_date
GROUP BY ALL
