WITH hits AS (SELECT * FROM raw_hits)
SELECT search_query, region_code, date_extract, hit_seq, published AS time_published,
       CASE WHEN published IS NULL THEN 'invalid time_published: ' || t.time_published END AS problem
FROM ({{typed_hits}}) t
