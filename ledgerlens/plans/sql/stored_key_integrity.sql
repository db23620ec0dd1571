-- Key, NULL and company violations of the stored fact table.
SELECT 'duplicate_id' AS rule, CAST(id AS VARCHAR) AS key, count(*) AS n_rows
FROM stored_facts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', concat_ws('|', coalesce(ticker, ''), coalesce(statement_type, ''),
                                  coalesce(line_item, ''), coalesce(strftime(period, '%Y-%m-%d'), '')), count(*)
FROM stored_facts GROUP BY ticker, statement_type, line_item, period HAVING count(*) > 1
UNION ALL
SELECT 'orphan', ticker, count(*) FROM stored_facts
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM company_list) GROUP BY ticker
UNION ALL
SELECT 'null_required', key, n_rows FROM (
    SELECT 'id' AS key, count(*) FILTER (WHERE id IS NULL) AS n_rows FROM stored_facts
    UNION ALL SELECT 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM stored_facts
    UNION ALL SELECT 'statement_type', count(*) FILTER (WHERE statement_type IS NULL) FROM stored_facts
    UNION ALL SELECT 'line_item', count(*) FILTER (WHERE line_item IS NULL) FROM stored_facts
    UNION ALL SELECT 'period', count(*) FILTER (WHERE period IS NULL) FROM stored_facts
) WHERE n_rows > 0
