-- One row per entry and numeric attribute.
SELECT search_query, region_code, date_extract, rank,
       unnest(['view_count', 'like_count', 'comment_count', 'age_days']) AS attribute,
       unnest([view_count, like_count, comment_count, age_days]) AS value
FROM ({{entries}})
