-- Raw text values longer than the table limits.
SELECT column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS n_rows
FROM (
    SELECT 'ticker' AS column_name, ticker AS value FROM raw_statement_rows WHERE length(ticker) > 10
    UNION ALL
    SELECT 'company_name', company_name FROM raw_statement_rows WHERE length(company_name) > 100
    UNION ALL
    SELECT 'line_item', line_item FROM raw_statement_rows WHERE length(line_item) > 150
)
GROUP BY 1, 2
