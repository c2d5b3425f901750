WITH due AS (
    SELECT search_query, region_code,
           unnest(generate_series(start_date, (SELECT max(date_extract) FROM videos), INTERVAL 1 DAY))::DATE
               AS date_extract
    FROM search_requests
),
missing AS (
    SELECT *, date_extract - row_number() OVER (
        PARTITION BY search_query, region_code ORDER BY date_extract
    )::INT AS stretch
    FROM due ANTI JOIN videos USING (search_query, region_code, date_extract)
)
SELECT search_query, region_code, min(date_extract) AS first_missing, max(date_extract) AS last_missing,
       count(*)::INT AS n_days
FROM missing
GROUP BY search_query, region_code, stretch
