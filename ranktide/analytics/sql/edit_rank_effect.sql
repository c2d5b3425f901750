WITH listed AS ({{entries}}),
edits AS (
    SELECT search_query, region_code, date_extract, video_id,
           coalesce(title <> lag(title) OVER history, false) AS title_changed,
           coalesce(description <> lag(description) OVER history, false) AS description_changed
    FROM listed
    WINDOW history AS (PARTITION BY search_query, region_code, video_id ORDER BY date_extract)
    QUALIFY title_changed OR description_changed
),
nearby AS (
    SELECT edits.*, rank, listed.date_extract - edits.date_extract AS distance
    FROM edits JOIN listed USING (search_query, region_code, video_id)
    WHERE distance BETWEEN -7 AND 6
)
SELECT * EXCLUDE (rank, distance),
       count(*) FILTER (distance < 0) AS n_before, avg(rank) FILTER (distance < 0) AS rank_before,
       count(*) FILTER (distance >= 0) AS n_after, avg(rank) FILTER (distance >= 0) AS rank_after
FROM nearby
GROUP BY ALL
