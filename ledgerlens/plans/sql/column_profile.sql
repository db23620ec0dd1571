-- Exact distinct values per serving-view column, NULL counting as a value.
WITH v AS (
    SELECT f.ticker, l.company_name, s.sector, f.statement_type, f.line_item, f.period, f.value,
           c.line_item IS NOT NULL AS is_core_metric, c.metric_category
    FROM stored_facts f
    JOIN company_list l ON f.ticker = l.ticker
    LEFT JOIN sector_map s ON f.ticker = s.ticker
    LEFT JOIN core_metric_map c ON f.line_item = c.line_item
)
SELECT column_name, n_distinct FROM (
    SELECT 'ticker' AS column_name, count(DISTINCT ticker) + max(CASE WHEN ticker IS NULL THEN 1 ELSE 0 END) AS n_distinct FROM v
    UNION ALL SELECT 'company_name', count(DISTINCT company_name) + max(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'sector', count(DISTINCT sector) + max(CASE WHEN sector IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'statement_type', count(DISTINCT statement_type) + max(CASE WHEN statement_type IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'line_item', count(DISTINCT line_item) + max(CASE WHEN line_item IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'period', count(DISTINCT period) + max(CASE WHEN period IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'value', count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'is_core_metric', count(DISTINCT is_core_metric) + max(CASE WHEN is_core_metric IS NULL THEN 1 ELSE 0 END) FROM v
    UNION ALL SELECT 'metric_category', count(DISTINCT metric_category) + max(CASE WHEN metric_category IS NULL THEN 1 ELSE 0 END) FROM v
)
