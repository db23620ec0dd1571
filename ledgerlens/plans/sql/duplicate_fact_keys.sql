-- Raw fact keys (period as text) carried by two or more loadable rows.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
)
SELECT ticker, statement_type, line_item, period, count(*) AS n_rows, count(DISTINCT value) AS n_values
FROM typed
WHERE value IS NOT NULL AND NOT isnan(value) AND ticker IS NOT NULL AND line_item IS NOT NULL AND period IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 2
