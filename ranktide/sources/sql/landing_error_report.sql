SELECT feed, file_name,
       CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
            WHEN call IS NULL THEN 'malformed'
            WHEN json_type(call, '$.response.error') <> 'NULL' THEN 'service_error'
            WHEN json_type(call, '$.response') = 'OBJECT' THEN 'ok'
            ELSE 'no_response' END AS status,
       coalesce(CASE WHEN json_type(call, '$.response.error.code') IN ('BIGINT', 'UBIGINT')
                     THEN try_cast(call ->> '$.response.error.code' AS INT) END, 0) AS error_code,
       count(*) AS n_lines, min(line_id) AS first_line_id
FROM ({{landed_objects}})
GROUP BY ALL
