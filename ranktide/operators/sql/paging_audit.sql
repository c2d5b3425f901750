WITH calls AS (
    SELECT search_query, region_code, date_extract, count(DISTINCT fetch_seq) AS n_calls,
           count(DISTINCT fetch_seq) FILTER (response IS NULL) AS n_failed
    FROM search_pages
    GROUP BY ALL
),
pages AS (
    SELECT search_query, region_code, date_extract, page_no, coalesce(len(response.items), 0) AS n_items,
           response.nextPageToken IS NULL AS is_last
    FROM ({{used_pages}})
)
SELECT calls.*, count(page_no) AS n_pages, coalesce(sum(n_items), 0)::BIGINT AS n_hits,
       coalesce(max(page_no) + 1, 0) - count(page_no) AS n_lost,
       count(*) FILTER (NOT is_last AND n_items < max_results) AS n_short,
       CASE WHEN bool_or(is_last) THEN 'end' WHEN max(page_no) = 19 THEN 'cap' ELSE 'broken' END AS stop_reason
FROM calls
LEFT JOIN pages USING (search_query, region_code, date_extract)
LEFT JOIN search_requests USING (search_query, region_code)
GROUP BY ALL
