-- Distinct (ticker, company name) pairs of the raw rows with their sector label.
SELECT r.ticker, r.company_name, s.sector
FROM (SELECT DISTINCT ticker, company_name FROM raw_statement_rows) r
LEFT JOIN sector_map s ON r.ticker = s.ticker
