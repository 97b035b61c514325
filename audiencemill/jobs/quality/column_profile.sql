WITH cells AS (
    SELECT 'client_records' AS dataset, column_name, v
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM client_records)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'financial_records', column_name, v
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM financial_records)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), flagged AS (
    SELECT *, column_name NOT IN ('id', 'signed_up_at', 'amount', 'added_at') AS is_text FROM cells
)
SELECT dataset, column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
       count(DISTINCT v) AS distinct_count,
       if(is_text, count(*) FILTER (v = ''), NULL) AS empty_count,
       if(is_text, count(*) FILTER (v LIKE ' %' OR v LIKE '% '), NULL) AS padded_count,
       if(is_text, CAST(max(length(v)) AS INT), NULL) AS max_length
FROM flagged
GROUP BY dataset, column_name, is_text
