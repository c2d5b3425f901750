WITH hits AS (SELECT * FROM raw_hits),
snapshots AS (
    SELECT search_query, region_code, date_extract, count(DISTINCT hit_seq) AS n_hits
    FROM raw_hits GROUP BY ALL
),
tried AS (SELECT * FROM snapshots ANTI JOIN videos USING (search_query, region_code, date_extract)),
rejected AS (
    SELECT * FROM tried SEMI JOIN (FROM ({{ranked_hits}}) WHERE NOT is_valid)
    USING (search_query, region_code, date_extract)
),
facts AS (SELECT * FROM ({{accepted_hits}}) SEMI JOIN tried USING (search_query, region_code, date_extract)),
arrivals AS (
    SELECT min(date_extract) AS date_extract FROM facts ANTI JOIN channels USING (channel_id) GROUP BY channel_id
),
days AS (
    SELECT unnest(generate_series(min(date_extract), max(date_extract), INTERVAL 1 DAY))::DATE AS day FROM raw_hits
),
counts AS (
    SELECT day,
           (SELECT count(*) FROM snapshots WHERE date_extract = day) AS n_snapshots,
           (SELECT coalesce(sum(n_hits), 0)::BIGINT FROM snapshots WHERE date_extract = day) AS n_hits,
           (SELECT count(*) FROM snapshots WHERE date_extract = day)
               - (SELECT count(*) FROM tried WHERE date_extract = day) AS n_skipped,
           (SELECT count(*) FROM rejected WHERE date_extract = day) AS n_rejected,
           (SELECT count(*) FROM facts WHERE date_extract = day) AS n_facts,
           (SELECT count(*) FROM arrivals WHERE date_extract = day) AS n_new_channels,
           (SELECT count(*) FROM channels)
               + (SELECT count(*) FROM arrivals WHERE date_extract <= day) AS n_channels
    FROM days
)
SELECT day AS date_extract,
       CASE WHEN n_hits = 0 THEN 'no_input' WHEN n_facts = 0 THEN 'nothing_loaded' ELSE 'loaded' END AS status,
       * EXCLUDE (day)
FROM counts
