WITH financial_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS is_sound,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM financial_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
       f[2] AS btc_a, f[3] AS cc_t,
       if(f[5] = trim(f[5]), try_cast(f[5] AS DECIMAL(14, 2)), NULL) AS amount,
       if(regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}'), try_cast(f[6] AS DATE), NULL) AS added_on,
       file_name AS source_file
FROM financial_lines
