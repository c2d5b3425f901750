WITH hits AS (SELECT * FROM raw_hits),
accepted AS (
    SELECT search_query, region_code, date_extract FROM hits
    EXCEPT SELECT search_query, region_code, date_extract FROM ({{ranked_hits}}) WHERE NOT is_valid
),
loaded AS ({{accepted_hits}}),
facts AS (
    SELECT 'kept' AS outcome, * FROM videos ANTI JOIN accepted USING (search_query, region_code, date_extract)
    UNION ALL BY NAME
    SELECT 'replaced' AS outcome, * FROM loaded SEMI JOIN videos USING (search_query, region_code, date_extract)
    UNION ALL BY NAME
    SELECT 'added' AS outcome, * FROM loaded ANTI JOIN videos USING (search_query, region_code, date_extract)
)
SELECT search_query, region_code, date_extract, outcome, count(*) AS n_rows,
       count(DISTINCT video_id) AS n_videos, max(rank) AS max_rank,
       coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM facts
GROUP BY ALL
