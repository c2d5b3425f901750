SELECT *, n_common / n_either AS jaccard FROM ({{search_pairs}}) WHERE 5 * n_common >= n_either
