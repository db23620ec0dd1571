-- Company-years with facts lacking some core metric category.
WITH per_year AS (
    SELECT f.ticker, CAST(year(f.period) AS INTEGER) AS year,
           list(DISTINCT c.metric_category) FILTER (WHERE c.metric_category IS NOT NULL) AS present
    FROM stored_facts f LEFT JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
    GROUP BY 1, 2
), m AS (
    SELECT ticker, year,
           list_sort(list_filter((SELECT list(DISTINCT metric_category) FROM core_metric_map),
                                 lambda x: NOT list_contains(coalesce(present, []), x))) AS missing
    FROM per_year
)
SELECT ticker, year, missing, CAST(len(missing) AS INTEGER) AS n_missing FROM m WHERE len(missing) > 0
