WITH daily AS (
    SELECT channel_id, date_extract, count(*) AS n_top FROM ({{entries}}) WHERE rank <= 100 GROUP BY ALL
)
SELECT channel_id, date_extract, channel_title, n_top,
       n_top / sum(n_top) OVER (PARTITION BY date_extract) AS share,
       (sum(n_top) OVER own_week)::BIGINT AS n_top_7d,
       sum(n_top) OVER own_week / sum(n_top) OVER whole_week AS share_7d
FROM daily LEFT JOIN channels USING (channel_id)
WINDOW own_week AS (PARTITION BY channel_id ORDER BY date_extract RANGE INTERVAL 6 DAYS PRECEDING),
       whole_week AS (ORDER BY date_extract RANGE INTERVAL 6 DAYS PRECEDING)
