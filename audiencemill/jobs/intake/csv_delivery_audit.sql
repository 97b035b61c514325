WITH files AS (
    SELECT dataset, file_name, min(delivered_at) AS delivered_at,
           count(*) FILTER (line_no > 1 AND trim(line_text, ' ') <> '') AS data_lines,
           count(*) FILTER (line_no > 1 AND trim(line_text, ' ') = '') AS blank_lines,
           list(line_text ORDER BY line_no) AS content
    FROM (SELECT 'clients' AS dataset, * FROM client_csv_lines
          UNION ALL SELECT 'financials', * FROM financial_csv_lines)
    GROUP BY dataset, file_name
)
SELECT dataset, file_name, delivered_at, data_lines, blank_lines,
       nullif(first_value(file_name) OVER (PARTITION BY dataset, content
                                           ORDER BY delivered_at, file_name), file_name) AS copy_of
FROM files
