-- Kendall's tau-b by brute force over all pairs.
WITH changes AS ({{rank_changes}}),
pairs AS (
    SELECT search_query, region_code, date_extract,
           sign(a.rank - b.rank) AS later, sign(a.prev_rank - b.prev_rank) AS earlier
    FROM changes a JOIN changes b USING (search_query, region_code, date_extract)
    WHERE a.video_id < b.video_id AND later IS NOT NULL AND earlier IS NOT NULL
),
orders AS (
    SELECT search_query, region_code, date_extract,
           count(*) FILTER (later * earlier > 0) AS same, count(*) FILTER (later * earlier < 0) AS opposite,
           sum(later * earlier) / nullif(sqrt(sum(abs(later)) * sum(abs(earlier))), 0) AS tau
    FROM pairs
    GROUP BY ALL
)
SELECT search_query, region_code, date_extract, prev_date,
       count(rank - prev_rank) AS n_common, count(rank - prev_rank) / count(*) AS jaccard,
       coalesce(same, 0) AS n_concordant, coalesce(opposite, 0) AS n_discordant, tau AS kendall_tau
FROM changes LEFT JOIN orders USING (search_query, region_code, date_extract)
GROUP BY ALL
