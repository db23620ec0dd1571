-- Total assets summed over 2025, ranked largest first, with a trillions label.
WITH t AS (
    SELECT f.ticker, sum(f.value) AS total_assets
    FROM stored_facts f
    JOIN core_metric_map c ON f.line_item = c.line_item
    WHERE f.ticker IN (SELECT ticker FROM company_list)
      AND f.line_item = 'Total Assets'
      AND f.period BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1
)
SELECT ticker, total_assets,
       CAST(row_number() OVER (ORDER BY total_assets DESC NULLS LAST, ticker) AS INTEGER) AS rank,
       CASE WHEN total_assets = 0 THEN '0'
            ELSE (CASE WHEN total_assets < 0 THEN '-' ELSE '' END)
                 || format('{:,}', CAST(round(abs(total_assets), -12) / 1000000000000 AS HUGEINT)) || ' T'
       END AS label
FROM t
