-- The landed lines that hold an answered call, with the fields that both feeds have.
SELECT line_id, feed, call, try_cast(call ->> 'fetch_seq' AS BIGINT) AS fetch_seq,
       try_cast(call ->> 'date_extract' AS DATE) AS date_extract
FROM ({{landed_objects}})
WHERE json_type(call, '$.response') = 'OBJECT'
  AND coalesce(json_type(call, '$.response.error'), 'NULL') = 'NULL'
  AND coalesce(json_type(call, '$.response.items'), 'NULL') IN ('NULL', 'ARRAY')
  AND json_type(call, '$.fetch_seq') IN ('BIGINT', 'UBIGINT')
  AND fetch_seq IS NOT NULL AND date_extract IS NOT NULL
