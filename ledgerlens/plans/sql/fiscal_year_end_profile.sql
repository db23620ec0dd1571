-- Month-days of each company's period ends.
SELECT ticker, list(DISTINCT strftime(period, '%m-%d') ORDER BY strftime(period, '%m-%d')) AS period_ends,
       strftime(max(period), '%m-%d') AS latest_period_end,
       count(DISTINCT strftime(period, '%m-%d')) >= 2 AS changed
FROM stored_facts GROUP BY 1
