WITH inputs AS (
    SELECT 'staging' AS table_name, count(*) AS size,
           (SELECT list(column_name) FROM (DESCRIBE staged_hits)) AS names FROM staged_hits
    UNION ALL SELECT 'channels', count(*), (SELECT list(column_name) FROM (DESCRIBE channels)) FROM channels
    UNION ALL SELECT 'videos', count(*), (SELECT list(column_name) FROM (DESCRIBE videos)) FROM videos
)
SELECT phase, table_name, CASE WHEN phase IN ('loaded', 'repeated') THEN size ELSE 0 END AS n_rows,
       array_to_string(list_sort(names), ',') AS column_names
FROM (SELECT *, unnest(['created', 'loaded', 'repeated', 'reset']) AS phase FROM inputs)
