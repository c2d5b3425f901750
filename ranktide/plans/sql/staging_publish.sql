WITH loaded AS (SELECT * FROM staged_hits ANTI JOIN videos USING (search_query, region_code, date_extract))
SELECT * FROM ({{titled_facts}})
