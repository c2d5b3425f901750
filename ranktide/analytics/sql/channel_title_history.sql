WITH daily AS (
    SELECT channel_id, date_extract, channel_title
    FROM (SELECT DISTINCT * FROM raw_hits WHERE channel_id IS NOT NULL AND channel_title IS NOT NULL)
    GROUP BY channel_id, date_extract, channel_title
    QUALIFY 1 = row_number() OVER (PARTITION BY channel_id, date_extract ORDER BY count(*) DESC, channel_title)
),
starts AS (
    SELECT * FROM daily
    QUALIFY channel_title IS DISTINCT FROM lag(channel_title) OVER (PARTITION BY channel_id ORDER BY date_extract)
)
SELECT channel_id, starts.channel_title, date_extract AS valid_from,
       lead(date_extract) OVER (PARTITION BY channel_id ORDER BY date_extract) AS valid_to,
       coalesce(starts.channel_title = channels.channel_title, false) AS is_stored
FROM starts LEFT JOIN channels USING (channel_id)
