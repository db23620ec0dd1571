-- Longest run of consecutive calendar years with negative core net income.
WITH y AS (
    SELECT f.ticker, CAST(year(f.period) AS INTEGER) AS year, sum(f.value) AS ni
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item = 'Net Income'
    GROUP BY 1, 2
), l AS (
    SELECT ticker, year, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS island
    FROM y WHERE ni < 0
), runs AS (
    SELECT ticker, CAST(count(*) AS INTEGER) AS run_years, min(year) AS first_year, max(year) AS last_year
    FROM l GROUP BY ticker, island
)
SELECT ticker, run_years, first_year, last_year
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY run_years DESC, first_year) AS r FROM runs)
WHERE r = 1
