WITH hits AS (SELECT * FROM raw_hits),
sizes AS (
    SELECT search_query, region_code, date_extract, count(*) AS n_rows, count(DISTINCT hit_seq) AS n_hits,
           count(DISTINCT hit_seq) FILTER (video_id IS NULL OR channel_id IS NULL) AS n_null_key
    FROM hits
    GROUP BY ALL
)
SELECT sizes.*, n_hits - n_null_key - count(rank) AS n_repeats, count(rank) AS n_kept,
       count(rank) FILTER (view_count IS NULL OR like_count IS NULL OR comment_count IS NULL) AS n_filled
FROM sizes LEFT JOIN ({{ranked_hits}}) USING (search_query, region_code, date_extract)
GROUP BY 1, 2, 3, 4, 5, 6
