WITH client_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS is_sound,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM client_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), financial_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(line_text, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*') AS is_sound,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM financial_csv_lines
    WHERE line_no > 1 AND trim(line_text, ' ') <> ''
), clients AS (
    SELECT if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
           f[4] AS email, f[5] AS country
    FROM client_lines
), financials AS (
    SELECT if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS id,
           f[2] AS btc_a, f[3] AS cc_t, file_name
    FROM financial_lines
)
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM clients c JOIN financials f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
