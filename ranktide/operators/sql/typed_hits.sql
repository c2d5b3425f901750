-- The rows of `hits` with their values parsed, and whether every value that is present is valid.
SELECT *,
       CASE WHEN regexp_full_match(view_count, '[0-9]+(\.0)?')
            THEN try_cast(split_part(view_count, '.', 1) AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(like_count, '[0-9]+(\.0)?')
            THEN try_cast(split_part(like_count, '.', 1) AS INT) END AS likes,
       CASE WHEN regexp_full_match(comment_count, '[0-9]+(\.0)?')
            THEN try_cast(split_part(comment_count, '.', 1) AS INT) END AS comments,
       CASE WHEN regexp_full_match(time_published, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ') AND time_published >= '0001'
            THEN try_strptime(time_published, '%Y-%m-%dT%H:%M:%SZ') END AS published,
       (view_count IS NULL) = (views IS NULL) AND (like_count IS NULL) = (likes IS NULL)
           AND (comment_count IS NULL) = (comments IS NULL)
           AND (time_published IS NULL) = (published IS NULL) AS is_valid
FROM hits
