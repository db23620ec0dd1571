-- Share of companies with facts in a year that report each core metric that year.
WITH facts AS (
    SELECT f.*, CAST(year(f.period) AS INTEGER) AS year
    FROM stored_facts f WHERE f.ticker IN (SELECT ticker FROM company_list)
), active AS (
    SELECT year, count(DISTINCT ticker) AS n_active FROM facts GROUP BY 1
), reporting AS (
    SELECT c.metric_category, f.year, count(DISTINCT f.ticker) AS n_companies
    FROM facts f JOIN core_metric_map c ON f.line_item = c.line_item GROUP BY 1, 2
)
SELECT m.metric_category, a.year, coalesce(r.n_companies, 0) AS n_companies, a.n_active,
       coalesce(r.n_companies, 0) / a.n_active AS share
FROM active a
CROSS JOIN (SELECT DISTINCT metric_category FROM core_metric_map) m
LEFT JOIN reporting r ON r.metric_category = m.metric_category AND r.year = a.year
