-- Rows, companies, shared and partial line items per raw statement file.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
), files AS (
    SELECT statement_type, count(*) AS n_rows, count(DISTINCT ticker) AS n_companies FROM typed GROUP BY 1
), items AS (
    SELECT statement_type, line_item, count(DISTINCT ticker) AS n
    FROM typed WHERE line_item IS NOT NULL GROUP BY 1, 2
)
SELECT f.statement_type, f.n_rows, f.n_companies,
       count(*) FILTER (WHERE i.n = f.n_companies) AS shared_items,
       count(*) FILTER (WHERE i.n < f.n_companies) AS partial_items
FROM files f LEFT JOIN items i USING (statement_type)
GROUP BY 1, 2, 3
