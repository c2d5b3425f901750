WITH listed AS (
    SELECT *, avg((rank <= 10)::INT) OVER (PARTITION BY region_code) AS usual FROM ({{entries}})
),
uses AS (
    SELECT region_code, video_id, rank, usual,
           unnest(list_distinct([lower(w) FOR w IN regexp_extract_all(title, '[\p{L}\p{Nd}]+')])) AS word
    FROM listed
)
SELECT region_code, word, count(DISTINCT video_id) AS n_videos, count(*) AS n_entries,
       count(*) FILTER (rank <= 10) AS n_top, n_top / n_entries / nullif(any_value(usual), 0) AS lift
FROM uses
GROUP BY region_code, word
HAVING n_videos >= 5
