WITH headers AS (
    SELECT file_name, delivered_at,
           list_transform(string_split(line_text, ','),
                          lambda x: lower(trim(x, ' ' || chr(65279)))) AS names
    FROM branch_csv_lines WHERE line_no = 1
), branch_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS is_sound,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM branch_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), named AS (
    SELECT *, f[list_position(names, 'id')] AS id_text,
           list_sort(list_filter(names, lambda x: x IN ('id', 'email', 'country'))) AS required
    FROM branch_lines LEFT JOIN headers USING (file_name)
), judged AS (
    SELECT *, CASE
        WHEN required IS DISTINCT FROM ['country', 'email', 'id'] THEN 'bad_header'
        WHEN NOT is_sound THEN 'bad_quoting'
        WHEN len(f) <> len(names) THEN 'bad_field_count'
        WHEN NOT regexp_full_match(id_text, '[+-]?[0-9]+') OR try_cast(id_text AS BIGINT) IS NULL
            THEN 'bad_id'
        ELSE 'ok' END AS status
    FROM named
)
SELECT file_name, line_no, status,
       if(status = 'ok', try_cast(id_text AS BIGINT), NULL) AS id,
       if(status = 'ok', f[list_position(names, 'email')], NULL) AS email,
       if(status = 'ok', f[list_position(names, 'country')], NULL) AS country
FROM judged
