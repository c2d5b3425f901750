SELECT * EXCLUDE (page_no) FROM ({{extracted_hits}})
