-- Yearly revenue and net income per sector.
SELECT s.sector, CAST(date_trunc('year', f.period) AS DATE) AS period_year,
       sum(CASE WHEN f.line_item = 'Total Revenue' THEN f.value END) AS revenue,
       sum(CASE WHEN f.line_item = 'Net Income' THEN f.value END) AS net_income,
       count(DISTINCT f.ticker) AS n_companies
FROM stored_facts f
JOIN core_metric_map c ON f.line_item = c.line_item
LEFT JOIN sector_map s ON f.ticker = s.ticker
WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item IN ('Total Revenue', 'Net Income')
GROUP BY 1, 2
