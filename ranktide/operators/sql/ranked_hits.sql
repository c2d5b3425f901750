-- The rows of `hits` that cleaning keeps, typed and ranked within their snapshot.
SELECT *, row_number() OVER (PARTITION BY search_query, region_code, date_extract ORDER BY hit_seq)::INT AS rank
FROM (
    SELECT * FROM ({{typed_hits}})
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_query, region_code, date_extract, video_id ORDER BY hit_seq
    )
)
