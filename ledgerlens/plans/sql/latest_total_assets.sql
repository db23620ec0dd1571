-- Total assets at each configured company's latest balance-sheet date.
SELECT ticker, period, value AS total_assets
FROM (
    SELECT ticker, period, value, row_number() OVER (PARTITION BY ticker ORDER BY period DESC) AS r
    FROM stored_facts
    WHERE statement_type = 'balance' AND line_item = 'Total Assets'
      AND ticker IN (SELECT ticker FROM company_list)
)
WHERE r = 1
