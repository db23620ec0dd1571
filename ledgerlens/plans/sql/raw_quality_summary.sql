-- Counts of each kind of dirt per raw statement file.
WITH first_seen AS (
    SELECT ticker, min(extracted_at) AS first_extracted FROM raw_statement_rows GROUP BY 1
), counts AS (
    SELECT r.source_file, count(*) AS n_rows,
           count(*) FILTER (WHERE value IS NULL) AS null_values,
           count(*) FILTER (WHERE isnan(value)) AS nan_values,
           count(*) FILTER (WHERE isinf(value)) AS infinite_values,
           count(*) FILTER (WHERE period IS NULL) AS null_periods,
           count(*) FILTER (WHERE period IS NOT NULL AND NOT (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL)) AS bad_periods,
           count(*) FILTER (WHERE line_item IS NULL) AS null_line_items,
           count(*) FILTER (WHERE r.extracted_at > f.first_extracted + INTERVAL 720 HOURS) AS late_rows
    FROM raw_statement_rows r LEFT JOIN first_seen f ON r.ticker = f.ticker
    GROUP BY 1
), d AS (
    SELECT source_file, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw_statement_rows) GROUP BY 1
), rs AS (
    SELECT source_file, count(*) AS restated_keys FROM (
        SELECT source_file, ticker, line_item, period FROM raw_statement_rows
        WHERE ticker IS NOT NULL AND line_item IS NOT NULL AND period IS NOT NULL
          AND value IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
        GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2
    ) GROUP BY 1
)
SELECT c.source_file, n_rows, null_values, nan_values, infinite_values, null_periods, bad_periods,
       null_line_items, n_rows - n_distinct AS exact_repeats, coalesce(restated_keys, 0) AS restated_keys, late_rows
FROM counts c LEFT JOIN d USING (source_file) LEFT JOIN rs USING (source_file)
