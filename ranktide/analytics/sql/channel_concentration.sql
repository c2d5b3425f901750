WITH shares AS (
    SELECT *, n_top / sum(n_top) OVER (PARTITION BY search_query, region_code, date_extract) AS share
    FROM ({{channel_figures}})
    WHERE n_top > 0
)
SELECT search_query, region_code, date_extract, sum(n_top)::BIGINT AS n_top, count(*) AS n_channels,
       list_sum(list(share ORDER BY share DESC)[:3]) AS top3_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
