-- Facts loaded from the raw rows once every label is replaced by its standard label.
WITH typed AS (
    SELECT *,
           CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                            WHEN 'balance_sheet_raw.csv' THEN 'balance'
                            WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS period_date,
           lower(trim(regexp_replace(line_item, '[\s\x{00A0}]+', ' ', 'g'))) AS spelling
    FROM raw_statement_rows
), known AS (
    SELECT DISTINCT statement_type, line_item, lower(trim(regexp_replace(line_item, '[\s\x{00A0}]+', ' ', 'g'))) AS spelling
    FROM stored_facts
), spellings AS (
    SELECT statement_type, spelling, min(line_item) AS label FROM known GROUP BY 1, 2
), matches AS (
    SELECT t.statement_type, t.line_item, s.line_item AS label, count(DISTINCT (t.ticker, t.period_date)) AS n
    FROM typed t
    JOIN stored_facts s ON s.ticker = t.ticker AND s.statement_type = t.statement_type AND s.period = t.period_date
     AND s.value = TRY_CAST(CAST(t.value AS VARCHAR) AS DECIMAL(28,6))
    WHERE t.line_item IS NOT NULL AND isfinite(t.value) AND t.value <> 0
    GROUP BY ALL
), figures AS (
    SELECT * FROM matches
    QUALIFY row_number() OVER (PARTITION BY statement_type, line_item ORDER BY n DESC, label) = 1
), named AS (
    SELECT t.* EXCLUDE (line_item), t.line_item AS raw_label,
           CASE WHEN k.line_item IS NOT NULL THEN t.line_item ELSE coalesce(s.label, f.label, t.line_item) END AS line_item
    FROM typed t
    LEFT JOIN known k ON k.statement_type = t.statement_type AND k.line_item = t.line_item
    LEFT JOIN spellings s ON s.statement_type = t.statement_type AND s.spelling = t.spelling
    LEFT JOIN figures f ON f.statement_type = t.statement_type AND f.line_item = t.line_item AND f.n >= 2
), facts AS (
    SELECT ticker, statement_type, line_item, period_date AS period, min(value) AS value,
           list_sort(list(DISTINCT raw_label)) AS raw_labels
    FROM named
    WHERE isfinite(value) AND line_item IS NOT NULL AND period_date IS NOT NULL
      AND length(ticker) <= 10 AND length(line_item) <= 150 AND ticker IN (SELECT ticker FROM company_list)
      AND TRY_CAST(CAST(value AS VARCHAR) AS DECIMAL(28,6)) IS NOT NULL
    GROUP BY 1, 2, 3, 4
    HAVING min(value) = max(value)
)
SELECT f.ticker, f.statement_type, f.line_item, f.period, CAST(CAST(f.value AS VARCHAR) AS DECIMAL(28,6)) AS value,
       c.metric_category, f.raw_labels
FROM facts f LEFT JOIN core_metric_map c ON c.line_item = f.line_item
