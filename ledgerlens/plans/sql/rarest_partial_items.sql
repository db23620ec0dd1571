-- The fifteen partial line items with the fewest holders per raw statement file.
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
), ranked AS (
    SELECT i.*, row_number() OVER (PARTITION BY i.statement_type ORDER BY i.n_companies, i.line_item) AS r
    FROM items i JOIN files f USING (statement_type)
    WHERE i.n_companies < f.n_companies
)
SELECT statement_type, CAST(r AS INTEGER) AS rank, line_item, n_companies, tickers
FROM ranked WHERE r <= 15
