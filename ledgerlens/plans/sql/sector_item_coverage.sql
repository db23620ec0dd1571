-- Share of each sector's companies (per raw file) reporting each line item.
WITH typed AS (
    SELECT r.*, s.sector,
           CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                            WHEN 'balance_sheet_raw.csv' THEN 'balance'
                            WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows r JOIN sector_map s ON r.ticker = s.ticker
), size AS (
    SELECT sector, statement_type, count(DISTINCT ticker) AS sector_size FROM typed GROUP BY 1, 2
)
SELECT t.sector, t.statement_type, t.line_item, count(DISTINCT t.ticker) AS n_companies,
       count(DISTINCT t.ticker) / any_value(z.sector_size) AS share
FROM typed t JOIN size z USING (sector, statement_type)
WHERE t.line_item IS NOT NULL
GROUP BY 1, 2, 3
