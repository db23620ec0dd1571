-- Yearly sums of core Total Revenue and Net Income per configured company.
SELECT f.ticker, f.line_item, CAST(date_trunc('year', f.period) AS DATE) AS period_year, sum(f.value) AS value
FROM stored_facts f
JOIN core_metric_map c ON f.line_item = c.line_item
WHERE f.ticker IN (SELECT ticker FROM company_list)
  AND f.line_item IN ('Total Revenue', 'Net Income')
GROUP BY 1, 2, 3
