WITH hits AS ({{search_extract}}), loaded AS ({{accepted_hits}}) SELECT * FROM ({{titled_facts}})
