-- Every distinct finite value of each restated raw fact key, with its extraction window.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
    WHERE ticker IS NOT NULL AND line_item IS NOT NULL AND period IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
), per_value AS (
    SELECT ticker, statement_type, line_item, period, value,
           min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted, count(*) AS n_rows
    FROM typed GROUP BY 1, 2, 3, 4, 5
)
SELECT p.*, k.n_values
FROM per_value p
JOIN (SELECT ticker, statement_type, line_item, period, count(*) AS n_values
      FROM per_value GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2) k
  USING (ticker, statement_type, line_item, period)
