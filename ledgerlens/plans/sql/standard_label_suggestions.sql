-- The stored line item whose figures each unknown raw label repeats for most companies and periods.
WITH typed AS (
    SELECT CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                            WHEN 'balance_sheet_raw.csv' THEN 'balance'
                            WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type,
           line_item, ticker,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS period,
           TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(28,6)) AS value
    FROM raw_statement_rows
    WHERE line_item IS NOT NULL AND isfinite(value) AND value <> 0
), odd AS (
    SELECT * FROM typed t
    WHERE period IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stored_facts s WHERE s.statement_type = t.statement_type AND s.line_item = t.line_item)
), matches AS (
    SELECT o.statement_type, o.line_item, s.line_item AS standard_label, count(DISTINCT (o.ticker, o.period)) AS n_matches
    FROM odd o
    JOIN stored_facts s ON s.ticker = o.ticker AND s.statement_type = o.statement_type AND s.period = o.period AND s.value = o.value
    GROUP BY ALL
), best AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY statement_type, line_item ORDER BY n_matches DESC, standard_label) = 1
), pairs AS (
    SELECT statement_type, line_item, count(DISTINCT (ticker, period)) AS n_pairs FROM odd GROUP BY ALL
)
SELECT b.statement_type, b.line_item, b.standard_label, c.metric_category, b.n_matches, p.n_pairs
FROM best b
JOIN pairs p USING (statement_type, line_item)
LEFT JOIN core_metric_map c ON c.line_item = b.standard_label
