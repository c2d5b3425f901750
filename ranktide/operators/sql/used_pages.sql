-- The earliest answered call of each page below the cap, through the first page without a token.
WITH answered AS (
    SELECT * FROM search_pages
    WHERE response IS NOT NULL AND page_no < 20
    QUALIFY 1 = row_number() OVER (
        PARTITION BY search_query, region_code, date_extract, page_no ORDER BY fetch_seq
    )
)
SELECT * FROM answered
QUALIFY page_no <= min(CASE WHEN response.nextPageToken IS NULL THEN page_no ELSE 20 END)
    OVER (PARTITION BY search_query, region_code, date_extract)
