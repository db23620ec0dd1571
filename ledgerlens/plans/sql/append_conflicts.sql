-- New facts whose key is stored with a different value.
WITH typed AS (
    SELECT *,
           CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                            WHEN 'balance_sheet_raw.csv' THEN 'balance'
                            WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS period_date
    FROM raw_statement_rows
), tagged AS (
    SELECT t.*,
           CASE WHEN value IS NULL OR isnan(value) THEN 'missing'
                WHEN ticker IS NULL OR line_item IS NULL OR period IS NULL THEN 'null_required'
                WHEN period_date IS NULL THEN 'bad_period'
                WHEN isinf(value) THEN 'infinite_value'
                WHEN length(ticker) > 10 OR length(line_item) > 150 THEN 'too_long'
                WHEN ticker NOT IN (SELECT ticker FROM company_list) THEN 'unknown_ticker'
           END AS reason
    FROM typed t
), stats AS (
    SELECT ticker, statement_type, line_item, period_date, min(value) AS vmin, max(value) AS vmax, count(*) AS n
    FROM tagged WHERE reason IS NULL
    GROUP BY ticker, statement_type, line_item, period_date
), facts AS (
    SELECT ticker, statement_type, line_item, period_date AS period,
           CAST(CAST(vmin AS VARCHAR) AS DECIMAL(28,6)) AS value
    FROM stats WHERE vmin = vmax
)
SELECT f.ticker, f.statement_type, f.line_item, f.period, f.value AS new_value,
       s.value AS stored_value, s.id AS stored_id
FROM facts f JOIN stored_facts s USING (ticker, statement_type, line_item, period)
WHERE f.value IS DISTINCT FROM s.value
