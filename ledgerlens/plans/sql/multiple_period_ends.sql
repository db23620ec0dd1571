-- Company-years with two or more distinct period ends.
SELECT ticker, CAST(year(period) AS INTEGER) AS year, list(DISTINCT period ORDER BY period) AS periods, count(*) AS n_facts
FROM stored_facts GROUP BY 1, 2 HAVING count(DISTINCT period) >= 2
