-- Cells of configured companies without corrupt lines and with some cell, one row each.
WITH lines AS (
    SELECT * FROM landed_statements WHERE ticker IN (SELECT ticker FROM company_list)
), verdict AS (
    SELECT ticker,
           count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt_lines,
           sum(CASE WHEN corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS all_cells
    FROM lines GROUP BY 1
)
SELECT l.line_item, c.cell.period AS period, c.cell.value AS value, l.ticker, k.company_name, l.statement_type
FROM lines l
JOIN verdict v ON l.ticker = v.ticker AND v.corrupt_lines = 0 AND v.all_cells > 0
JOIN company_list k ON l.ticker = k.ticker
CROSS JOIN LATERAL (SELECT unnest(l.cells) AS cell) c
