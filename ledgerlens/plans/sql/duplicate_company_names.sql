-- Tickers seen under two or more company names.
SELECT ticker, list(DISTINCT company_name ORDER BY company_name) AS names,
       count(DISTINCT company_name) AS n_names, count(*) AS n_rows
FROM raw_statement_rows
GROUP BY 1
HAVING count(DISTINCT company_name) >= 2
