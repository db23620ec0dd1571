-- Raw rows whose period is not a strict yyyy-MM-dd date or whose value is infinite.
SELECT line_item, period, value, ticker, source_file,
       CASE WHEN NOT (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL) THEN 'bad_period' ELSE 'infinite_value' END AS reason
FROM raw_statement_rows
WHERE value IS NOT NULL AND NOT isnan(value) AND period IS NOT NULL
  AND (NOT (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL) OR isinf(value))
