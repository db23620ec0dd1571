WITH start AS (
    SELECT ticker, company_name FROM company_list WHERE ticker IN (SELECT ticker FROM stored_facts)
),
fetched AS (
    SELECT ticker, company_name, CASE WHEN extracted_at < TIMESTAMPTZ '2026-01-15 00:00:00+00' THEN 1 ELSE 2 END AS load
    FROM raw_statement_rows
),
firsts AS (
    SELECT ticker, min(load) AS first_load FROM fetched WHERE ticker NOT IN (SELECT ticker FROM start) GROUP BY ticker
),
added AS (
    SELECT f.ticker, first_load, CASE WHEN count(DISTINCT company_name) = 1 THEN min(company_name) END AS company_name
    FROM firsts f JOIN fetched ON fetched.ticker = f.ticker AND load = first_load GROUP BY f.ticker, first_load
),
register AS (
    SELECT ticker, company_name, 0 AS first_load FROM start UNION ALL SELECT ticker, company_name, first_load FROM added
),
names AS (
    SELECT r.ticker, list_sort(list(DISTINCT f.company_name)) AS other_names
    FROM register r JOIN fetched f ON f.ticker = r.ticker AND f.company_name IS DISTINCT FROM r.company_name GROUP BY r.ticker
)
SELECT r.ticker, r.company_name, s.sector, r.first_load, coalesce(n.other_names, []) AS other_names
FROM register r LEFT JOIN sector_map s ON s.ticker = r.ticker LEFT JOIN names n ON n.ticker = r.ticker
