-- The serving view: facts of configured companies with name, sector and core flag.
SELECT f.ticker, l.company_name, s.sector, f.statement_type, f.line_item, f.period, f.value,
       c.line_item IS NOT NULL AS is_core_metric, c.metric_category
FROM stored_facts f
JOIN company_list l ON f.ticker = l.ticker
LEFT JOIN sector_map s ON f.ticker = s.ticker
LEFT JOIN core_metric_map c ON f.line_item = c.line_item
