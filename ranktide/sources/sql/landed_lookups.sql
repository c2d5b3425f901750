-- The usable lines of the details feed, in the shape of video_details.
SELECT line_id, fetch_seq, date_extract, call ->> 'video_id' AS video_id, call ->> 'part' AS part,
       from_json(call -> 'response', '{"items": [{
           "snippet": {"description": "VARCHAR"},
           "statistics": {"viewCount": "VARCHAR", "likeCount": "VARCHAR", "commentCount": "VARCHAR"}
       }]}') AS response
FROM ({{landed_calls}})
WHERE feed = 'details' AND video_id IS NOT NULL AND part IS NOT NULL
