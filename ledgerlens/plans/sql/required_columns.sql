-- Raw rows with NULL in a required fact column, per statement type.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
), c AS (
    SELECT statement_type,
           count(*) FILTER (WHERE ticker IS NULL) AS ticker,
           count(*) FILTER (WHERE line_item IS NULL) AS line_item,
           count(*) FILTER (WHERE period IS NULL) AS period
    FROM typed GROUP BY 1
)
SELECT statement_type, column_name, n_rows
FROM (UNPIVOT c ON ticker, line_item, period INTO NAME column_name VALUE n_rows)
WHERE n_rows > 0
