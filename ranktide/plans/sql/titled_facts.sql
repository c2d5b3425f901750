-- The rows of `loaded`, with the titles that the dimension holds once they are loaded.
SELECT loaded.* REPLACE (
    CASE WHEN channels.channel_id IS NOT NULL THEN channels.channel_title
         ELSE first_value(loaded.channel_title) OVER (
             PARTITION BY loaded.channel_id ORDER BY date_extract, search_query, region_code, rank, loaded
         ) END AS channel_title
)
FROM loaded LEFT JOIN channels ON channels.channel_id = loaded.channel_id
