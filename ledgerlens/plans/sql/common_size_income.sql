-- Income facts as a share of the company-period's total revenue.
WITH f AS (
    SELECT *, max(CASE WHEN line_item = 'Total Revenue' THEN value END) OVER (PARTITION BY ticker, period) AS revenue
    FROM stored_facts WHERE statement_type = 'income'
)
SELECT ticker, period, line_item, value, CAST(value AS DOUBLE) / CAST(revenue AS DOUBLE) AS share
FROM f WHERE revenue IS NOT NULL AND revenue <> 0
