WITH scoped AS (
    SELECT 'search' AS grain, region_code AS region, search_query AS query, * FROM videos
    UNION ALL SELECT 'region', region_code, NULL, * FROM videos
    UNION ALL SELECT 'all', NULL, NULL, * FROM videos
),
marked AS (
    SELECT *, row_number() OVER video = 1 AS is_first, max(view_count) OVER video AS views,
           max(like_count) OVER video AS likes, max(comment_count) OVER video AS comments
    FROM scoped
    WINDOW video AS (PARTITION BY date_extract, grain, region, query, video_id)
)
SELECT date_extract, grain, region AS region_code, query AS search_query,
       count(DISTINCT (marked.search_query, marked.region_code)) AS n_searches,
       count(DISTINCT video_id) AS n_videos, count(DISTINCT channel_id) AS n_channels,
       coalesce(sum(views) FILTER (is_first), 0)::BIGINT AS total_views,
       coalesce(sum(likes) FILTER (is_first), 0)::BIGINT AS total_likes,
       coalesce(sum(comments) FILTER (is_first), 0)::BIGINT AS total_comments
FROM marked
GROUP BY date_extract, grain, region, query
