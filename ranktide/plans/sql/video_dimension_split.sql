SELECT video_id,
       row_number() OVER (
           PARTITION BY video_id
           ORDER BY min(date_extract), title NULLS FIRST, description NULLS FIRST,
                    time_published NULLS FIRST, channel_id
       )::INT AS version_no,
       title, description, time_published, channel_id,
       min(date_extract) AS first_seen, max(date_extract) AS last_seen, count(*) AS n_facts
FROM videos
GROUP BY video_id, title, description, time_published, channel_id
