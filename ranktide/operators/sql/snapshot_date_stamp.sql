SELECT search_query, region_code, max_results,
       greatest((SELECT max(date_extract) + 1 FROM videos), max(start_date) OVER ()) AS date_extract
FROM search_requests
