-- Each video's ranks in a snapshot and in the search's previous one.
WITH listed AS ({{entries}}),
steps AS (
    SELECT *, lag(date_extract) OVER (PARTITION BY search_query, region_code ORDER BY date_extract) AS prev_date
    FROM (SELECT DISTINCT search_query, region_code, date_extract FROM videos)
    QUALIFY prev_date IS NOT NULL
),
later AS (
    SELECT steps.*, video_id, rank, band
    FROM steps JOIN listed USING (search_query, region_code, date_extract)
),
earlier AS (
    SELECT s.*, video_id, rank AS prev_rank, band AS prev_band
    FROM steps s JOIN listed l
      ON l.search_query = s.search_query AND l.region_code = s.region_code AND l.date_extract = s.prev_date
)
SELECT * FROM later FULL JOIN earlier USING (search_query, region_code, date_extract, prev_date, video_id)
