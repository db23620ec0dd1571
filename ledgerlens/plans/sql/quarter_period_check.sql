-- Statements with period ends both three and twelve months apart.
WITH periods AS (
    SELECT ticker, statement_type, period FROM stored_facts
    UNION
    SELECT ticker, statement_type, period FROM quarterly_facts
), steps AS (
    SELECT *, (year(period) * 12 + month(period))
              - lag(year(period) * 12 + month(period)) OVER (PARTITION BY ticker, statement_type ORDER BY period) AS step
    FROM periods
), doubled AS (
    SELECT ticker, statement_type, list(y ORDER BY y) AS summed_years
    FROM (SELECT ticker, statement_type, CAST(year(period) AS INTEGER) AS y FROM periods GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
)
SELECT s.ticker, s.statement_type,
       count(*) FILTER (WHERE step = 3) AS quarterly_steps,
       count(*) FILTER (WHERE step = 12) AS annual_steps,
       min(period) FILTER (WHERE step = 3) AS first_quarterly,
       coalesce(any_value(d.summed_years), []) AS summed_years
FROM steps s LEFT JOIN doubled d USING (ticker, statement_type)
GROUP BY s.ticker, s.statement_type
HAVING count(*) FILTER (WHERE step = 3) > 0 AND count(*) FILTER (WHERE step = 12) > 0
