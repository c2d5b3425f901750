WITH needed AS (
    SELECT *, unnest(['snippet', 'statistics']) AS part
    FROM (
        SELECT date_extract, video_id, count(DISTINCT (fetch_seq, item_pos)) AS n_hits
        FROM ({{page_items}})
        WHERE video_id <> ''
        GROUP BY ALL
    )
),
counting AS (
    SELECT * FROM video_details
    QUALIFY 1 = row_number() OVER (PARTITION BY date_extract, video_id, part ORDER BY response IS NULL, fetch_seq)
)
SELECT date_extract, video_id, part,
       CASE WHEN fetch_seq IS NULL THEN 'missing' WHEN response IS NULL THEN 'failed' ELSE 'empty' END AS reason,
       n_hits
FROM needed LEFT JOIN counting USING (date_extract, video_id, part)
WHERE coalesce(len(response.items), 0) = 0
