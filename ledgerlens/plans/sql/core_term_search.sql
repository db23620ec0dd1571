-- Audit terms against each raw statement file: matches and the companies lacking each.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type
    FROM raw_statement_rows
), held AS (
    SELECT DISTINCT statement_type, line_item, ticker FROM typed WHERE line_item IS NOT NULL
), matches AS (
    SELECT DISTINCT h.statement_type, t.term, h.line_item
    FROM (SELECT DISTINCT statement_type, line_item FROM held) h
    JOIN audit_terms t ON contains(lower(h.line_item), t.term)
), file_tickers AS (
    SELECT DISTINCT statement_type, ticker FROM typed
), missing AS (
    SELECT m.statement_type, m.term, m.line_item, list(ft.ticker ORDER BY ft.ticker) AS missing_tickers
    FROM matches m JOIN file_tickers ft USING (statement_type)
    WHERE NOT EXISTS (
        SELECT 1 FROM held h
        WHERE h.statement_type = m.statement_type AND h.line_item = m.line_item AND h.ticker = ft.ticker)
    GROUP BY 1, 2, 3
)
SELECT m.statement_type, m.term, m.line_item,
       coalesce(x.missing_tickers, CAST([] AS VARCHAR[])) AS missing_tickers,
       CASE WHEN x.missing_tickers IS NULL THEN 'ALL' ELSE 'MISSING' END AS status
FROM matches m LEFT JOIN missing x USING (statement_type, term, line_item)
UNION ALL
SELECT p.statement_type, t.term, NULL, NULL, 'NOT_FOUND'
FROM (SELECT DISTINCT statement_type FROM typed WHERE statement_type IS NOT NULL) p, audit_terms t
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.statement_type = p.statement_type AND m.term = t.term)
