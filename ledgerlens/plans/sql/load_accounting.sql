-- Per statement type: raw rows, dropped, quarantined, loaded and repeated rows of the fact load.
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
), per_type AS (
    SELECT statement_type, count(*) AS raw_rows,
           count(*) FILTER (WHERE reason = 'missing') AS dropped_missing,
           count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'missing') AS early
    FROM tagged GROUP BY 1
), per_key AS (
    SELECT statement_type,
           sum(CASE WHEN vmin <> vmax THEN n ELSE 0 END) AS conflicted,
           count(*) FILTER (WHERE vmin = vmax) AS loaded,
           sum(CASE WHEN vmin = vmax THEN n - 1 ELSE 0 END) AS repeats
    FROM stats GROUP BY 1
)
SELECT p.statement_type, p.raw_rows, p.dropped_missing,
       CAST(p.early + coalesce(k.conflicted, 0) AS BIGINT) AS quarantined,
       CAST(coalesce(k.loaded, 0) AS BIGINT) AS loaded,
       CAST(coalesce(k.repeats, 0) AS BIGINT) AS repeats
FROM per_type p LEFT JOIN per_key k USING (statement_type)
