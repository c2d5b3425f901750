WITH split AS (
    SELECT search_query, region_code, rank,
           [lower(word) FOR word IN regexp_extract_all(search_query, '[\p{L}\p{Nd}]+')] AS wanted,
           [lower(word) FOR word IN regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}]+')] AS in_title,
           [lower(word) FOR word IN regexp_extract_all(coalesce(description, ''), '[\p{L}\p{Nd}]+')] AS in_text
    FROM ({{entries}})
)
SELECT search_query, region_code,
       CASE WHEN NOT list_has_any(in_title, wanted) THEN 'none'
            WHEN list_has_all(in_title, wanted) THEN 'all' ELSE 'some' END AS title_match,
       CASE WHEN NOT list_has_any(in_text, wanted) THEN 'none'
            WHEN list_has_all(in_text, wanted) THEN 'all' ELSE 'some' END AS description_match,
       count(*) AS n_entries, count(*) FILTER (rank <= 10) AS n_top, avg(rank) AS mean_rank
FROM split
GROUP BY ALL
