-- Configured companies without a sector, and sector labels of unconfigured tickers.
SELECT ticker, 'no_sector' AS issue, CAST(NULL AS VARCHAR) AS sector
FROM company_list WHERE ticker NOT IN (SELECT ticker FROM sector_map)
UNION ALL
SELECT ticker, 'no_company', sector
FROM sector_map WHERE ticker NOT IN (SELECT ticker FROM company_list)
