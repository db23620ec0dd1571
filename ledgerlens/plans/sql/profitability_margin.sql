-- Net margin per company and calendar year over core Total Revenue and Net Income facts.
WITH core AS (
    SELECT f.ticker, f.line_item, f.value, CAST(date_trunc('year', f.period) AS DATE) AS period_year
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
      AND f.line_item IN ('Total Revenue', 'Net Income')
), agg AS (
    SELECT ticker, period_year,
           sum(value) AS bar_value,
           sum(CASE WHEN line_item = 'Total Revenue' THEN value END) AS revenue,
           sum(CASE WHEN line_item = 'Net Income' THEN value END) AS net_income
    FROM core
    GROUP BY ticker, period_year
)
SELECT ticker, period_year, bar_value, revenue, net_income,
       CAST(net_income AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS net_margin,
       CASE WHEN revenue <> 0 AND net_income IS NOT NULL
            THEN printf('%.1f%%', round(CAST(net_income AS DOUBLE) / CAST(revenue AS DOUBLE) * 100, 1) + 0.0)
       END AS margin_label
FROM agg
