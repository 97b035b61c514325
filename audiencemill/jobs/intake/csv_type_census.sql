WITH lines AS (
    SELECT list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM financial_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), cells AS (
    SELECT column_no::INT AS column_no, f[column_no] AS v FROM lines, range(1, 7) t(column_no)
), counted AS (
    SELECT column_no, count(*) AS value_count, CASE
        WHEN v IS NULL THEN NULL
        WHEN regexp_full_match(v, '[+-]?0*[0-9]{1,38}') THEN
            CASE WHEN try_cast(v AS INT) IS NOT NULL THEN 'int'
                 WHEN try_cast(v AS BIGINT) IS NOT NULL THEN 'bigint' ELSE 'decimal' END
        WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?0*[0-9]{1,3})?')
             AND isfinite(try_cast(v AS DOUBLE))
             AND (try_cast(v AS DOUBLE) <> 0 OR regexp_full_match(v, '[+-]?[0.]+([eE].*)?'))
             OR regexp_full_match(v, 'NaN|[+-]?(Infinity|Inf|inf)') THEN 'double'
        WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d') AND try_cast(v AS DATE) IS NOT NULL THEN 'date'
        WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d(:\d\d(\.\d{1,6}0{0,3})?)?'
                                  || '( ?(Z|UTC|[+-]\d\d(:?\d\d)?))?')
             AND try_cast(v[:16] AS TIMESTAMP) IS NOT NULL THEN 'timestamp'
        WHEN lower(v) IN ('true', 'false') THEN 'boolean'
        ELSE 'string' END AS value_type
    FROM cells GROUP BY ALL
), needed AS (
    SELECT column_no, list_distinct(list(value_type)) AS types FROM counted GROUP BY column_no
)
SELECT column_no, ['id', 'btc_a', 'cc_t', 'cc_n', 'amount', 'added_on'][column_no] AS column_name,
       CASE WHEN len(types) = 0 THEN 'string'
            WHEN len(types) = 1 THEN types[1]
            WHEN list_has_all(['int', 'bigint'], types) THEN 'bigint'
            WHEN list_has_all(['int', 'bigint', 'decimal'], types) THEN 'decimal'
            WHEN list_has_all(['int', 'bigint', 'decimal', 'double'], types) THEN 'double'
            WHEN list_has_all(['date', 'timestamp'], types) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       value_type, value_count
FROM counted JOIN needed USING (column_no)
