WITH hits AS (SELECT * FROM raw_hits) SELECT * FROM ({{accepted_hits}})
