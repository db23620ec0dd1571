-- Cash flows per company and year against net income and revenue.
WITH facts AS (
    SELECT *, CAST(date_trunc('year', period) AS DATE) AS period_year
    FROM stored_facts WHERE ticker IN (SELECT ticker FROM company_list)
), profits AS (
    SELECT ticker, period_year,
           sum(value) FILTER (WHERE line_item = 'Total Revenue') AS revenue,
           sum(value) FILTER (WHERE line_item = 'Net Income') AS net_income
    FROM facts WHERE line_item IN (SELECT line_item FROM core_metric_map) GROUP BY ALL
), flows AS (
    SELECT ticker, period_year,
           sum(value) FILTER (WHERE line_item = 'Operating Cash Flow') AS operating_cash_flow,
           sum(value) FILTER (WHERE line_item = 'Capital Expenditure') AS capital_expenditure,
           sum(value) FILTER (WHERE line_item = 'Free Cash Flow') AS free_cash_flow
    FROM facts
    WHERE statement_type = 'cashflow' AND value IS NOT NULL
      AND line_item IN ('Operating Cash Flow', 'Capital Expenditure', 'Free Cash Flow')
    GROUP BY ALL
)
SELECT f.*,
       CAST(operating_cash_flow AS DOUBLE) / nullif(CAST(net_income AS DOUBLE), 0) AS cash_conversion,
       CAST(free_cash_flow AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS fcf_margin
FROM flows f LEFT JOIN profits USING (ticker, period_year)
