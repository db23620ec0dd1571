-- Landed lines, cells, corrupt lines and tickers per UTC hour of landing time.
SELECT time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at, 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_lines,
       CAST(sum(CASE WHEN corrupt_record IS NULL AND cells IS NOT NULL THEN len(cells) ELSE 0 END) AS BIGINT) AS n_cells,
       count(*) FILTER (WHERE corrupt_record IS NOT NULL) AS n_corrupt,
       count(DISTINCT ticker) AS n_tickers
FROM landed_statements
WHERE fetched_at IS NOT NULL
GROUP BY 1, 2
