-- Labels that differ only by case or white space.
WITH labels AS (
    SELECT line_item, count(*) AS n FROM raw_statement_rows WHERE line_item IS NOT NULL GROUP BY 1
)
SELECT lower(trim(regexp_replace(line_item, '[\s\x{00A0}]+', ' ', 'g'))) AS normalized,
       list(line_item ORDER BY line_item) AS variants, sum(n) AS n_rows
FROM labels GROUP BY 1 HAVING count(*) >= 2
