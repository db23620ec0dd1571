-- Serving-view rows split by the core-metric flag.
SELECT c.line_item IS NOT NULL AS is_core_metric, count(*) AS n_rows
FROM stored_facts f
JOIN company_list l ON f.ticker = l.ticker
LEFT JOIN core_metric_map c ON f.line_item = c.line_item
GROUP BY 1
