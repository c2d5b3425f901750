WITH hits AS (SELECT DISTINCT * FROM raw_hits),
cells AS (
    SELECT search_query, region_code, date_extract, hit_seq,
           unnest(['view_count', 'like_count', 'comment_count', 'time_published']) AS column_name,
           unnest([view_count, like_count, comment_count, time_published]) AS value,
           unnest([views IS NULL, likes IS NULL, comments IS NULL, published IS NULL]) AS unparsed
    FROM ({{typed_hits}})
)
SELECT cells.* EXCLUDE (unparsed),
       CASE WHEN column_name <> 'time_published' AND regexp_full_match(value, '[0-9]+(\.0)?')
            THEN 'range' ELSE 'format' END AS reason,
       rank IS NOT NULL AS blocks_load
FROM cells LEFT JOIN ({{ranked_hits}}) USING (search_query, region_code, date_extract, hit_seq)
WHERE value IS NOT NULL AND unparsed
