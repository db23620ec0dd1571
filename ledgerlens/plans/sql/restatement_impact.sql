-- Yearly core figures that a restatement merge would change.
WITH typed AS (
    SELECT *, CASE source_file WHEN 'income_statement_raw.csv' THEN 'income'
                               WHEN 'balance_sheet_raw.csv' THEN 'balance'
                               WHEN 'cashflow_raw.csv' THEN 'cashflow' END AS statement_type,
           CASE WHEN regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS d
    FROM raw_statement_rows
), valid AS (
    SELECT * FROM typed
    WHERE value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
      AND ticker IS NOT NULL AND line_item IS NOT NULL AND d IS NOT NULL
      AND length(ticker) <= 10 AND length(line_item) <= 150
      AND ticker IN (SELECT ticker FROM company_list)
), latest AS (
    SELECT ticker, statement_type, line_item, d AS period, min(value) AS lo, max(value) AS hi
    FROM (SELECT *, max(extracted_at) OVER (PARTITION BY ticker, statement_type, line_item, d) AS m FROM valid)
    WHERE extracted_at = m
    GROUP BY 1, 2, 3, 4
    HAVING min(value) = max(value)
), raw_value AS (
    SELECT ticker, statement_type, line_item, period, CAST(CAST(hi AS VARCHAR) AS DECIMAL(28,6)) AS v FROM latest
), both_values AS (
    SELECT ticker, line_item, period, s.value AS stored, coalesce(r.v, s.value) AS merged
    FROM stored_facts s FULL OUTER JOIN raw_value r USING (ticker, statement_type, line_item, period)
), sums AS (
    SELECT ticker, CAST(year(period) AS INTEGER) AS year, metric_category, sum(stored) AS stored_value, sum(merged) AS merged_value
    FROM both_values JOIN core_metric_map USING (line_item)
    WHERE ticker IN (SELECT ticker FROM company_list)
    GROUP BY ALL
)
SELECT *, merged_value - stored_value AS change FROM sums WHERE stored_value IS DISTINCT FROM merged_value
