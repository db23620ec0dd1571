-- Liabilities and equity per company over 2025 with the stacked total and its rank.
WITH parts AS (
    SELECT f.ticker, f.line_item, sum(f.value) AS value
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
      AND f.line_item IN ('Total Liabilities Net Minority Interest', 'Total Equity Gross Minority Interest')
      AND f.period BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1, 2
), stacks AS (
    SELECT ticker, sum(value) AS stack_total FROM parts GROUP BY 1
), ranked AS (
    SELECT ticker, stack_total,
           CAST(row_number() OVER (ORDER BY stack_total DESC NULLS LAST, ticker) AS INTEGER) AS rank
    FROM stacks
)
SELECT p.ticker, p.line_item, p.value, r.stack_total, r.rank
FROM parts p JOIN ranked r USING (ticker)
