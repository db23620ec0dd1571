-- Configured companies whose latest stored period is before 2024-01-01.
SELECT f.ticker, l.company_name, max(f.period) AS last_period, count(*) AS n_facts
FROM stored_facts f JOIN company_list l ON f.ticker = l.ticker
GROUP BY 1, 2
HAVING max(f.period) < DATE '2024-01-01'
