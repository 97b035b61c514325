WITH client_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS is_sound,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM client_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
)
SELECT if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
       f[4] AS email, f[5] AS country
FROM client_lines
