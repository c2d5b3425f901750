SELECT search_query, region_code, date_extract, page_no, fetch_seq,
       coalesce(len(response.items), 0)::INT AS n_items
FROM ({{used_pages}})
