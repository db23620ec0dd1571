-- Each distinct raw row once.
SELECT DISTINCT line_item, period, value, ticker, company_name, source_file, extracted_at FROM raw_statement_rows
