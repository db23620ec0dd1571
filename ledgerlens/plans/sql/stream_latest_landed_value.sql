-- Latest landed value per fact key, by landing time then landing id.
WITH cells AS (
    SELECT l.ticker, l.statement_type, l.line_item, c.cell.period AS period, c.cell.value AS value,
           l.fetched_at, l.landing_id
    FROM landed_statements l CROSS JOIN LATERAL (SELECT unnest(l.cells) AS cell) c
    WHERE l.corrupt_record IS NULL
)
SELECT ticker, statement_type, line_item, period, value, fetched_at, landing_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, statement_type, line_item, period
                                 ORDER BY fetched_at DESC, landing_id DESC) AS r
    FROM cells WHERE value IS NOT NULL
)
WHERE r = 1
