-- Holders of every line item per raw statement file.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
), files AS (
    SELECT statement_type, count(DISTINCT ticker) AS n_companies FROM typed GROUP BY 1
), items AS (
    SELECT statement_type, line_item, count(DISTINCT ticker) AS n_companies,
           list(DISTINCT ticker ORDER BY ticker) AS tickers
    FROM typed WHERE line_item IS NOT NULL GROUP BY 1, 2
)
SELECT i.statement_type, i.line_item, i.n_companies, i.tickers, i.n_companies = f.n_companies AS is_shared
FROM items i JOIN files f USING (statement_type)
