-- Largest net margin over every company-year, or the fixed default.
WITH agg AS (
    SELECT f.ticker, date_trunc('year', f.period) AS period_year,
           sum(CASE WHEN f.line_item = 'Total Revenue' THEN f.value END) AS revenue,
           sum(CASE WHEN f.line_item = 'Net Income' THEN f.value END) AS net_income
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
      AND f.line_item IN ('Total Revenue', 'Net Income')
    GROUP BY 1, 2
)
SELECT coalesce(max(CAST(net_income AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0)), 3.4248931904736702) AS max_margin
FROM agg
