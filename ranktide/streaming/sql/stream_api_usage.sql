WITH calls AS (
    SELECT 'search' AS feed, fetch_seq, fetched_at, response IS NULL AS failed, len(response.items) AS n_items
    FROM search_pages
    UNION SELECT 'details', fetch_seq, fetched_at, response IS NULL, len(response.items) FROM video_details
)
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (failed) AS n_failed,
       count(*) FILTER (NOT failed AND coalesce(n_items, 0) = 0) AS n_empty
FROM calls
GROUP BY ALL
