-- Per ticker and raw company name: period range, extraction times, rows and name count.
WITH p AS (
    SELECT *, CASE WHEN (regexp_full_match(period, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(period, '%Y-%m-%d') IS NOT NULL) THEN CAST(try_strptime(period, '%Y-%m-%d') AS DATE) END AS d
    FROM raw_statement_rows
), per_name AS (
    SELECT ticker, company_name, min(d) AS first_period, max(d) AS last_period,
           min(extracted_at) AS first_extracted, max(extracted_at) AS last_extracted, count(*) AS n_rows
    FROM p GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY ticker) AS n_names FROM per_name
