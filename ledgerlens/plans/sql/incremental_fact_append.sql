-- Per landed batch key: batch_conflict, conflict, skip or append against the stored facts.
WITH lines AS (
    SELECT * FROM landed_statements WHERE ticker IN (SELECT ticker FROM company_list)
), verdict AS (
    SELECT ticker,
           count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS corrupt_lines,
           sum(CASE WHEN corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS all_cells
    FROM lines GROUP BY 1
), cells AS (
    SELECT l.ticker, l.statement_type, l.line_item, c.cell.period AS period_text, c.cell.value AS value
    FROM lines l
    JOIN verdict v ON l.ticker = v.ticker AND v.corrupt_lines = 0 AND v.all_cells > 0
    CROSS JOIN LATERAL (SELECT unnest(l.cells) AS cell) c
), batch AS (
    SELECT ticker, statement_type, line_item, CAST(try_strptime(period_text, '%Y-%m-%d') AS DATE) AS period, value
    FROM cells
    WHERE value IS NOT NULL AND regexp_full_match(period_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(period_text, '%Y-%m-%d') IS NOT NULL
), k AS (
    SELECT ticker, statement_type, line_item, period, min(value) AS vmin, max(value) AS vmax
    FROM batch GROUP BY 1, 2, 3, 4
)
SELECT k.ticker, k.statement_type, k.line_item, k.period,
       CASE WHEN vmin <> vmax THEN NULL ELSE CAST(CAST(vmin AS VARCHAR) AS DECIMAL(28,6)) END AS value,
       s.value AS stored_value,
       CASE WHEN vmin <> vmax THEN 'batch_conflict'
            WHEN s.id IS NOT NULL AND CAST(CAST(vmin AS VARCHAR) AS DECIMAL(28,6)) IS DISTINCT FROM s.value THEN 'conflict'
            WHEN s.id IS NOT NULL THEN 'skip'
            ELSE 'append' END AS action
FROM k LEFT JOIN stored_facts s USING (ticker, statement_type, line_item, period)
