WITH tops AS (
    SELECT search_query, date_extract, region_code, map(list(video_id), list(rank)) AS ranks
    FROM ({{entries}})
    WHERE rank <= 100
    GROUP BY ALL
),
pairs AS (
    SELECT search_query, date_extract, a.region_code AS region_a, b.region_code AS region_b,
           a.ranks AS in_a, b.ranks AS in_b, list_intersect(map_keys(a.ranks), map_keys(b.ranks)) AS shared
    FROM tops a JOIN tops b USING (search_query, date_extract)
    WHERE a.region_code < b.region_code
)
SELECT search_query, date_extract, region_a, region_b, len(shared) AS n_common,
       len(map_keys(in_a)) - len(shared) AS n_only_a, len(map_keys(in_b)) - len(shared) AS n_only_b,
       list_avg([abs(in_a[video] - in_b[video]) FOR video IN shared]) AS mean_rank_gap
FROM pairs
