-- The archived files with the date in their name, and whether they are in the archive's format.
SELECT *, try_cast(regexp_extract(object_key, '_(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE) AS file_date,
       CASE WHEN ends_with(body, chr(10)) THEN body ELSE body || chr(10) END AS text,
       regexp_full_match(
           text,
           'date_extract,video_id,title,description,view_count,like_count,comment_count,'
           || 'time_published,channel_id,channel_title\r?\n'
           || '((("[^"]*")+|[^",\r\n]*)(,(("[^"]*")+|[^",\r\n]*)){9}\r?\n)*'
       ) AS is_readable
FROM archive_files
