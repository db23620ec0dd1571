-- Landed cells per statement type, corrupt lines and extract status per configured ticker.
WITH counts AS (
    SELECT ticker,
           sum(CASE WHEN statement_type = 'income' AND corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS income_rows,
           sum(CASE WHEN statement_type = 'balance' AND corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS balance_rows,
           sum(CASE WHEN statement_type = 'cashflow' AND corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS cashflow_rows,
           count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt_lines
    FROM landed_statements GROUP BY 1
)
SELECT k.ticker,
       CAST(coalesce(income_rows, 0) AS BIGINT) AS income_rows,
       CAST(coalesce(balance_rows, 0) AS BIGINT) AS balance_rows,
       CAST(coalesce(cashflow_rows, 0) AS BIGINT) AS cashflow_rows,
       CAST(coalesce(corrupt_lines, 0) AS BIGINT) AS corrupt_lines,
       CASE WHEN coalesce(corrupt_lines, 0) > 0
              OR coalesce(income_rows, 0) + coalesce(balance_rows, 0) + coalesce(cashflow_rows, 0) = 0
            THEN 'failed' ELSE 'ok' END AS status
FROM company_list k LEFT JOIN counts c ON k.ticker = c.ticker
