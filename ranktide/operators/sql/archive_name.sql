SELECT DISTINCT search_query, region_code, date_extract,
       'search_extract_' || strftime(date_extract, '%Y-%m-%d') || '.csv' AS archive_name
FROM raw_hits
