-- The six core metrics side by side per company and period.
SELECT f.ticker, f.period,
       sum(CASE WHEN c.metric_category = 'revenue' THEN f.value END) AS revenue,
       sum(CASE WHEN c.metric_category = 'net_income' THEN f.value END) AS net_income,
       sum(CASE WHEN c.metric_category = 'total_assets' THEN f.value END) AS total_assets,
       sum(CASE WHEN c.metric_category = 'total_liabilities' THEN f.value END) AS total_liabilities,
       sum(CASE WHEN c.metric_category = 'total_equity' THEN f.value END) AS total_equity,
       sum(CASE WHEN c.metric_category = 'operating_expense' THEN f.value END) AS operating_expense
FROM stored_facts f
JOIN core_metric_map c ON f.line_item = c.line_item
GROUP BY 1, 2
