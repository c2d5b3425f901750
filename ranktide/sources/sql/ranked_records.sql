-- The archived records that cleaning keeps, typed and ranked within their file.
WITH hits AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_extract, '\d{4}-\d\d-\d\d') THEN try_cast(date_extract AS DATE) END
            AS date_extract
    )
    FROM ({{raw_csv_scan}})
    WHERE video_id IS NOT NULL AND channel_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY object_key, video_id ORDER BY hit_seq)
)
SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY hit_seq)::INT AS rank FROM ({{typed_hits}})
