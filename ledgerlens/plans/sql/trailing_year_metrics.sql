-- Sums over four calendar quarters in a row, at every quarter end.
WITH quarters AS (
    SELECT ticker, year(period) * 4 + quarter(period) AS q, last_day(max(date_trunc('quarter', period)) + INTERVAL 2 MONTH) AS quarter_end,
           sum(value) FILTER (WHERE metric_category = 'revenue') AS revenue,
           sum(value) FILTER (WHERE metric_category = 'net_income') AS net_income,
           sum(value) FILTER (WHERE metric_category = 'total_assets') AS total_assets
    FROM quarterly_facts JOIN core_metric_map USING (line_item)
    WHERE value IS NOT NULL AND metric_category IN ('revenue', 'net_income', 'total_assets')
    GROUP BY ticker, year(period) * 4 + quarter(period)
), sums AS (
    SELECT a.ticker, a.quarter_end, a.total_assets,
           CASE WHEN count(b.revenue) = 4 THEN sum(b.revenue) END AS revenue,
           CASE WHEN count(b.net_income) = 4 THEN sum(b.net_income) END AS net_income
    FROM quarters a JOIN quarters b ON a.ticker = b.ticker AND b.q BETWEEN a.q - 3 AND a.q
    GROUP BY ALL
)
SELECT ticker, quarter_end, revenue, net_income,
       CAST(net_income AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS net_margin, total_assets
FROM sums
