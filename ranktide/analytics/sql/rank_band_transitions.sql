SELECT *, n_moves / sum(n_moves) OVER (PARTITION BY region_code, from_band) AS share
FROM (
    SELECT region_code, coalesce(prev_band, 'absent') AS from_band, coalesce(band, 'absent') AS to_band,
           count(*) AS n_moves
    FROM ({{rank_changes}})
    WHERE date_extract = prev_date + 1
    GROUP BY ALL
)
