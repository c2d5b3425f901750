SELECT fetch_seq, date_extract, video_id, part, item.snippet.description AS description,
       item.statistics.viewCount AS view_count, item.statistics.likeCount AS like_count,
       item.statistics.commentCount AS comment_count
FROM (SELECT *, response.items[1] AS item FROM video_details)
