-- Companies, and their sectors, that report every core metric in each year of a span.
WITH complete AS (
    SELECT ticker, CAST(year(period) AS INTEGER) AS year
    FROM stored_facts
    WHERE value IS NOT NULL AND ticker IN (SELECT ticker FROM company_list) AND line_item IN (SELECT line_item FROM core_metric_map)
    GROUP BY ALL
    HAVING count(DISTINCT line_item) = (SELECT count(DISTINCT line_item) FROM core_metric_map)
), covered AS (
    SELECT a.ticker, a.year AS first_year, b.year AS last_year
    FROM complete a
    JOIN complete b ON a.ticker = b.ticker AND a.year <= b.year
    JOIN complete c ON a.ticker = c.ticker AND c.year BETWEEN a.year AND b.year
    GROUP BY ALL
    HAVING count(*) = b.year - a.year + 1
)
SELECT first_year, last_year, count(DISTINCT ticker) AS n_companies, count(DISTINCT sector) AS n_sectors
FROM covered LEFT JOIN sector_map USING (ticker)
GROUP BY ALL
