SELECT * EXCLUDE (description, view_count, like_count, comment_count, page_no) FROM ({{extracted_hits}})
