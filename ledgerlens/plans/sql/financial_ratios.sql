-- Yearly core ratios per configured company.
WITH w AS (
    SELECT f.ticker, CAST(date_trunc('year', f.period) AS DATE) AS period_year,
           sum(CASE WHEN c.metric_category = 'revenue' THEN f.value END) AS revenue,
           sum(CASE WHEN c.metric_category = 'net_income' THEN f.value END) AS net_income,
           sum(CASE WHEN c.metric_category = 'total_assets' THEN f.value END) AS total_assets,
           sum(CASE WHEN c.metric_category = 'total_liabilities' THEN f.value END) AS total_liabilities,
           sum(CASE WHEN c.metric_category = 'total_equity' THEN f.value END) AS total_equity,
           sum(CASE WHEN c.metric_category = 'operating_expense' THEN f.value END) AS operating_expense
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
    GROUP BY 1, 2
)
SELECT ticker, period_year,
       CAST(net_income AS DOUBLE) / nullif(CAST(total_assets AS DOUBLE), 0) AS roa,
       CAST(net_income AS DOUBLE) / nullif(CAST(total_equity AS DOUBLE), 0) AS roe,
       CAST(total_liabilities AS DOUBLE) / nullif(CAST(total_equity AS DOUBLE), 0) AS debt_to_equity,
       CAST(operating_expense AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS opex_ratio
FROM w
