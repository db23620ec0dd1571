-- Raw tickers missing from the company list.
SELECT ticker, count(*) AS n_rows
FROM raw_statement_rows
WHERE ticker NOT IN (SELECT ticker FROM company_list)
GROUP BY 1
