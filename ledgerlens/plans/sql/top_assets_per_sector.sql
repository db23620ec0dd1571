-- The five largest labelled companies by 2025 total assets in each sector.
WITH a AS (
    SELECT f.ticker, s.sector, sum(f.value) AS total_assets
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    JOIN sector_map s ON f.ticker = s.ticker
    WHERE f.ticker IN (SELECT ticker FROM company_list) AND f.line_item = 'Total Assets'
      AND year(f.period) = 2025
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY sector ORDER BY total_assets DESC, ticker) AS rank
    FROM a WHERE total_assets IS NOT NULL
)
SELECT sector, CAST(rank AS INTEGER) AS rank, ticker, total_assets FROM r WHERE rank <= 5
