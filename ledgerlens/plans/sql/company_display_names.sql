-- Display label per configured company: alias, else ticker.
SELECT l.ticker, l.company_name, coalesce(a.alias, l.ticker) AS display_name
FROM company_list l LEFT JOIN ticker_aliases a ON l.ticker = a.ticker
