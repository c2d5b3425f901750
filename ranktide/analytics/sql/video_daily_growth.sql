SELECT video_id, date_extract, lag(date_extract) OVER history AS prev_date, views AS view_count,
       views - lag(views) OVER history AS views_gained,
       likes - lag(likes) OVER history AS likes_gained,
       comments - lag(comments) OVER history AS comments_gained,
       views_gained / (date_extract - prev_date) AS views_per_day
FROM (
    SELECT video_id, date_extract, max(view_count) AS views, max(like_count)::BIGINT AS likes,
           max(comment_count)::BIGINT AS comments
    FROM videos GROUP BY ALL
)
WINDOW history AS (PARTITION BY video_id ORDER BY date_extract)
