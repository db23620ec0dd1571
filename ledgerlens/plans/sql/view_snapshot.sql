-- Rows of the serving view.
SELECT count(*) AS n_rows
FROM stored_facts f JOIN company_list l ON f.ticker = l.ticker
