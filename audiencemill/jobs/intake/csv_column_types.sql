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
    WHERE line_no > 1
), declared AS (
    SELECT file_name, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name
    FROM headers
), cells AS (
    SELECT file_name, generate_subscripts(f, 1) AS column_no, unnest(f) AS v
    FROM branch_lines JOIN headers USING (file_name)
    WHERE is_sound AND len(f) = len(names)
), found AS (
    SELECT file_name, column_no, count(*) AS value_count, CASE
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS INT) IS NOT NULL)
            THEN 'int'
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS BIGINT) IS NOT NULL)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      AND try_cast(v AS DATE) IS NOT NULL) THEN 'date'
        END AS inferred_type
    FROM cells WHERE v IS NOT NULL
    GROUP BY file_name, column_no
)
SELECT file_name, CAST(column_no AS INT) AS column_no, column_name,
       coalesce(value_count, 0) AS value_count, coalesce(inferred_type, 'string') AS inferred_type
FROM declared LEFT JOIN found USING (file_name, column_no)
