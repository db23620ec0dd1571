-- Line items stored under two or more statement types.
WITH per_company AS (
    SELECT line_item, ticker FROM stored_facts GROUP BY 1, 2 HAVING count(DISTINCT statement_type) >= 2
)
SELECT f.line_item, list(DISTINCT f.statement_type ORDER BY f.statement_type) AS statement_types,
       coalesce((SELECT count(*) FROM per_company p WHERE p.line_item = f.line_item), 0) AS n_companies,
       count(*) AS n_facts
FROM stored_facts f GROUP BY f.line_item HAVING count(DISTINCT f.statement_type) >= 2
