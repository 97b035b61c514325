WITH separators AS (
    SELECT separator, preference, '[' || separator || ']' AS cut,
           '("(?:[^"]|"")*"|[^"' || separator || ']*)' AS field
    FROM (VALUES (',', 1), (';', 2), (chr(9), 3), ('|', 4)) t(separator, preference)
), lines AS (
    SELECT file_name, line_no, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS line
    FROM branch_csv_lines
), cuts AS (
    SELECT file_name, line_no, separator, preference,
           if(regexp_full_match(line, field || '(?:' || cut || field || ')*'),
              regexp_extract_all(line || separator, field || cut, 1), NULL) AS f
    FROM lines, separators WHERE trim(line, ' ') <> ''
), widest AS (
    SELECT file_name, separator,
           list_transform(f, lambda x:
               lower(trim(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), ' '))) AS spelt
    FROM cuts WHERE line_no = 1 AND f IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY len(f) DESC, preference) = 1
), named AS (
    SELECT file_name, separator, place,
           CASE name WHEN '' THEN 'column_' || place WHEN 'email_address' THEN 'email'
                     ELSE name END AS standard
    FROM (SELECT *, generate_subscripts(spelt, 1) AS place, unnest(spelt) AS name FROM widest)
), layouts AS (
    SELECT file_name, separator,
           list(if(nth > 1, standard || '_' || nth, standard) ORDER BY place) AS names
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name, standard ORDER BY place)
                    + (standard IN ('source_file', 'source_line'))::INT AS nth FROM named)
    GROUP BY file_name, separator HAVING list_unique(names) = len(names)
), judged AS (
    SELECT file_name, CASE WHEN names IS NULL THEN 'bad_header' WHEN f IS NULL THEN 'bad_quoting'
                           WHEN len(f) <> len(names) THEN 'bad_field_count' ELSE 'ok' END AS status
    FROM cuts LEFT JOIN layouts USING (file_name)
    WHERE line_no > 1 AND cuts.separator = coalesce(layouts.separator, ',')
)
SELECT file_name, separator, names,
       count(*) FILTER (status = 'ok') AS row_count,
       count(*) FILTER (status = 'bad_header') AS bad_header,
       count(*) FILTER (status = 'bad_quoting') AS bad_quoting,
       count(*) FILTER (status = 'bad_field_count') AS bad_field_count
FROM (SELECT DISTINCT file_name FROM lines)
LEFT JOIN layouts USING (file_name) LEFT JOIN judged USING (file_name)
GROUP BY ALL
