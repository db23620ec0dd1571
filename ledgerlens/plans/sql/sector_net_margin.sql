-- Net margin per sector and year from company-level sums.
WITH m AS (
    SELECT f.ticker, CAST(date_trunc('year', f.period) AS DATE) AS period_year,
           sum(CASE WHEN f.line_item = 'Total Revenue' THEN f.value END) AS revenue,
           sum(CASE WHEN f.line_item = 'Net Income' THEN f.value END) AS net_income
    FROM stored_facts f JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item IN ('Total Revenue', 'Net Income')
    GROUP BY 1, 2
)
SELECT s.sector, m.period_year, sum(revenue) AS revenue, sum(net_income) AS net_income,
       CAST(sum(net_income) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0) AS net_margin,
       count(*) FILTER (WHERE net_income < 0) AS n_loss,
       count(*) FILTER (WHERE revenue <> 0 AND net_income IS NOT NULL) AS n_margin
FROM m LEFT JOIN sector_map s ON m.ticker = s.ticker
GROUP BY 1, 2
