-- Assets minus liabilities plus equity per balance sheet holding all three.
WITH s AS (
    SELECT ticker, period,
           max(CASE WHEN line_item = 'Total Assets' THEN value END) AS total_assets,
           max(CASE WHEN line_item = 'Total Liabilities Net Minority Interest' THEN value END) AS total_liabilities,
           max(CASE WHEN line_item = 'Total Equity Gross Minority Interest' THEN value END) AS total_equity,
           bool_or(line_item = 'Total Assets') AS a, bool_or(line_item = 'Total Liabilities Net Minority Interest') AS l,
           bool_or(line_item = 'Total Equity Gross Minority Interest') AS e
    FROM stored_facts WHERE statement_type = 'balance'
    GROUP BY 1, 2
)
SELECT ticker, period, total_assets, total_liabilities, total_equity,
       total_assets - (total_liabilities + total_equity) AS difference,
       total_assets - (total_liabilities + total_equity) = 0 AS balanced
FROM s WHERE a AND l AND e
