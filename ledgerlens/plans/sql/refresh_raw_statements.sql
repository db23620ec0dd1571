-- Extracted rows of the new fetch, and the previous rows of configured companies that have none.
WITH lines AS (
    SELECT * FROM landed_statements WHERE ticker IN (SELECT ticker FROM company_list)
), verdict AS (
    SELECT ticker FROM lines GROUP BY 1
    HAVING count(corrupt_record) = 0 AND sum(coalesce(len(cells), 0)) > 0
), new AS (
    SELECT l.line_item, c.cell.period AS period, c.cell.value AS value, l.ticker, k.company_name, l.statement_type
    FROM lines l
    JOIN verdict v ON l.ticker = v.ticker
    JOIN company_list k ON l.ticker = k.ticker
    CROSS JOIN LATERAL (SELECT unnest(l.cells) AS cell) c
)
SELECT *, 'new' AS fetch FROM new
UNION ALL
SELECT r.line_item, r.period, r.value, r.ticker, k.company_name,
       CASE r.source_file WHEN 'income_statement_raw.csv' THEN 'income'
                          WHEN 'balance_sheet_raw.csv' THEN 'balance'
                          WHEN 'cashflow_raw.csv' THEN 'cashflow' END, 'previous'
FROM raw_statement_rows r
JOIN company_list k ON r.ticker = k.ticker
WHERE r.ticker NOT IN (SELECT ticker FROM verdict)
