-- Reported history per configured company.
SELECT ticker, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS n_periods,
       count(DISTINCT (statement_type, line_item)) AS n_line_items,
       count(*) AS n_facts,
       count(DISTINCT statement_type) AS n_statement_types
FROM stored_facts
WHERE ticker IN (SELECT ticker FROM company_list)
GROUP BY 1
