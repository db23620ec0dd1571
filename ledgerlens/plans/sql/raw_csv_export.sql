-- The raw rows as the CSV round trip must return them.
SELECT line_item, period, value, ticker, company_name, source_file FROM raw_statement_rows
