SELECT hashtag, count(*) AS n_entries, count(*) FILTER (rank <= 100) AS n_top,
       count(DISTINCT video_id) AS n_videos, count(DISTINCT channel_id) AS n_channels, avg(rank) AS mean_rank
FROM (
    SELECT rank, video_id, channel_id, unnest(list_distinct(
        [lower(tag) FOR tag IN regexp_extract_all(description, '#([\p{L}\p{Nd}_]+)', 1)]
    )) AS hashtag
    FROM ({{entries}})
)
GROUP BY ALL
