SELECT line_id, video_id, view_count, like_count, comment_count
FROM ({{video_details_scan}})
WHERE part = 'statistics'
