WITH archived AS (SELECT * FROM ({{ranked_records}}) WHERE date_extract IS NOT NULL),
files AS (SELECT DISTINCT object_key, search_query, region_code, date_extract FROM archived),
facts AS (
    SELECT files.*, video_id, rank AS stored_rank
    FROM files JOIN ({{entries}}) USING (search_query, region_code, date_extract)
)
SELECT object_key, search_query, region_code, date_extract,
       count(*) FILTER (rank = stored_rank) AS n_same, count(*) FILTER (rank <> stored_rank) AS n_moved,
       count(*) FILTER (stored_rank IS NULL) AS n_archive_only, count(*) FILTER (rank IS NULL) AS n_stored_only
FROM archived FULL JOIN facts USING (object_key, search_query, region_code, date_extract, video_id)
GROUP BY ALL
