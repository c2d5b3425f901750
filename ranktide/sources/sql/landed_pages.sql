-- The usable lines of the search feed, in the shape of search_pages.
SELECT line_id, fetch_seq, call ->> 'search_query' AS search_query, call ->> 'region_code' AS region_code,
       date_extract, try_cast(call ->> 'page_no' AS INT) AS page_no,
       from_json(call -> 'response', '{"nextPageToken": "VARCHAR", "items": [{
           "id": {"videoId": "VARCHAR"},
           "snippet": {"title": "VARCHAR", "publishedAt": "VARCHAR", "channelId": "VARCHAR", "channelTitle": "VARCHAR"}
       }]}') AS response
FROM ({{landed_calls}})
WHERE feed = 'search' AND search_query IS NOT NULL AND region_code IS NOT NULL AND page_no IS NOT NULL
