SELECT channel_id, CASE WHEN channel_id IS NULL THEN 'null' ELSE 'duplicate' END AS violation,
       count(*) AS n_rows
FROM (
    SELECT * FROM channels
    UNION ALL SELECT DISTINCT channel_id, channel_title FROM raw_hits ANTI JOIN channels USING (channel_id)
)
GROUP BY channel_id
HAVING n_rows > 1 OR channel_id IS NULL
