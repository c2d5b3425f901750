WITH wanted AS (
    SELECT *
    FROM (SELECT *, file_date AS date_extract FROM ({{archive_contents}}) WHERE file_date IS NOT NULL)
    ANTI JOIN videos USING (search_query, region_code, date_extract)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_query, region_code, file_date ORDER BY stored_at DESC, object_key DESC
    )
),
contents AS (
    SELECT object_key, bool_and(is_valid AND date_extract IS NOT DISTINCT FROM file_date) AS is_sound,
           count(*) AS n_kept, sum(views) AS all_views
    FROM ({{ranked_records}})
    GROUP BY object_key
)
SELECT search_query, region_code, date_extract, object_key,
       CASE WHEN is_sound THEN 'loaded' WHEN is_readable AND n_kept IS NULL THEN 'empty' ELSE 'rejected' END
           AS status,
       CASE WHEN is_sound THEN n_kept ELSE 0 END AS n_facts,
       CASE WHEN is_sound THEN coalesce(all_views, 0) ELSE 0 END::BIGINT AS total_views
FROM wanted LEFT JOIN contents USING (object_key)
