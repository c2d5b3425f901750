WITH viewed AS (SELECT * FROM ({{entries}}) WHERE view_count > 0),
steps AS (
    SELECT search_query, region_code, ln(b.view_count / a.view_count) AS growth, a.rank - b.rank AS gain
    FROM viewed a JOIN viewed b USING (search_query, region_code, video_id)
    WHERE b.date_extract = a.date_extract + 1
)
SELECT search_query, region_code, count(gain) AS n,
       CASE WHEN count(DISTINCT growth) > 1 AND count(DISTINCT gain) > 1
            THEN corr(growth, gain) END AS correlation
FROM (SELECT DISTINCT search_query, region_code FROM videos) LEFT JOIN steps USING (search_query, region_code)
GROUP BY ALL
