WITH sightings AS (
    SELECT *, date_extract = max(date_extract) OVER (PARTITION BY video_id) AS is_latest
    FROM (SELECT * FROM videos UNION ALL BY NAME SELECT * FROM staged_hits)
)
SELECT video_id, min(date_extract) AS first_seen, max(date_extract) AS last_seen, min(rank) AS best_rank,
       max(channel_id) FILTER (is_latest) AS channel_id, max(title) FILTER (is_latest) AS title,
       max(view_count) FILTER (is_latest) AS view_count, max(like_count) FILTER (is_latest) AS like_count,
       max(comment_count) FILTER (is_latest) AS comment_count
FROM sightings
GROUP BY video_id
