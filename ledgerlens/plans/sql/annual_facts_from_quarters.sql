-- Annual core amounts that the quarterly statements give for years without a stored fact.
WITH quarters AS (
    SELECT ticker, statement_type, line_item, period, value
    FROM quarterly_facts
    WHERE value IS NOT NULL AND ticker IN (SELECT ticker FROM company_list) AND line_item IN (SELECT line_item FROM core_metric_map)
    QUALIFY row_number() OVER (PARTITION BY ticker, statement_type, line_item, period ORDER BY fetched_at DESC, id DESC) = 1
), ends AS (
    SELECT ticker, month(max(period)) AS last_month FROM stored_facts GROUP BY 1
), last AS (
    SELECT DISTINCT q.ticker, q.statement_type, q.line_item,
           last_day(make_date(y.year, coalesce(e.last_month, 12), 1)) AS period
    FROM quarters q
    LEFT JOIN ends e USING (ticker)
    CROSS JOIN LATERAL (SELECT unnest([year(q.period), year(q.period) + 1]) AS year) y
), annual AS (
    SELECT l.ticker, l.statement_type, l.line_item, l.period, sum(q.value) AS value
    FROM last l
    JOIN quarters q ON q.ticker = l.ticker AND q.statement_type = l.statement_type AND q.line_item = l.line_item
     AND (q.period = l.period
          OR l.statement_type <> 'balance' AND q.period IN (last_day(l.period - INTERVAL 3 MONTH), last_day(l.period - INTERVAL 6 MONTH),
                                                            last_day(l.period - INTERVAL 9 MONTH)))
    WHERE l.statement_type IN ('income', 'balance', 'cashflow')
    GROUP BY ALL
    HAVING count(*) = CASE l.statement_type WHEN 'balance' THEN 1 ELSE 4 END
)
SELECT ticker, statement_type, line_item, period, CAST(value AS DECIMAL(28,6)) AS value
FROM annual a
WHERE NOT EXISTS (SELECT 1 FROM stored_facts s
                  WHERE s.ticker = a.ticker AND s.statement_type = a.statement_type AND s.line_item = a.line_item
                    AND year(s.period) = year(a.period))
