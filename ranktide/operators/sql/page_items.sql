-- One flat row per item of every row of search_pages.
SELECT * EXCLUDE (item), item.id.videoId AS video_id, item.snippet.title AS title,
       item.snippet.publishedAt AS time_published, item.snippet.channelId AS channel_id,
       item.snippet.channelTitle AS channel_title
FROM (
    SELECT * EXCLUDE (response), (generate_subscripts(response.items, 1) - 1)::INT AS item_pos,
           unnest(response.items) AS item
    FROM search_pages
)
