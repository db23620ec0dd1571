-- Facts per statement type.
SELECT statement_type, count(*) AS n_facts FROM stored_facts GROUP BY 1
