SELECT * EXCLUDE (landed_at) REPLACE (
    coalesce(view_count, '0') AS view_count,
    coalesce(like_count, '0') AS like_count,
    coalesce(comment_count, '0') AS comment_count
)
FROM raw_hits
