-- Company share of its sector's yearly total assets, with rank in the sector.
WITH a AS (
    SELECT f.ticker, CAST(year(f.period) AS INTEGER) AS year, s.sector, sum(f.value) AS total_assets
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    JOIN sector_map s ON f.ticker = s.ticker
    WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item = 'Total Assets'
    GROUP BY 1, 2, 3
)
SELECT ticker, year, sector, total_assets,
       sum(total_assets) OVER (PARTITION BY sector, year) AS sector_total,
       CAST(total_assets AS DOUBLE) / nullif(CAST(sum(total_assets) OVER (PARTITION BY sector, year) AS DOUBLE), 0) AS share,
       CAST(row_number() OVER (PARTITION BY sector, year ORDER BY total_assets DESC NULLS LAST, ticker) AS INTEGER) AS rank_in_sector
FROM a
