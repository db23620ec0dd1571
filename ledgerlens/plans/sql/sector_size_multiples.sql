-- Median total assets inside a sector against the median of all other companies, per year.
WITH a AS (
    SELECT f.ticker, CAST(year(f.period) AS INTEGER) AS year, s.sector, CAST(sum(f.value) AS DOUBLE) AS amount
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    JOIN sector_map s ON f.ticker = s.ticker
    WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item = 'Total Assets'
    GROUP BY 1, 2, 3
    HAVING sum(f.value) IS NOT NULL
), own AS (
    SELECT sector, year, count(*) AS n_companies, median(amount) AS median_assets FROM a GROUP BY 1, 2
), others AS (
    SELECT own.sector, own.year, median(a.amount) AS other_median
    FROM own JOIN a ON a.year = own.year AND a.sector <> own.sector
    GROUP BY 1, 2
)
SELECT sector, year, n_companies, median_assets, other_median, median_assets / nullif(other_median, 0) AS multiple
FROM own LEFT JOIN others USING (sector, year)
