WITH cells AS (
    SELECT id, column_name, replace(replace(v, ' ', ''), '-', '') AS digits
    FROM (SELECT id, btc_a, cc_t FROM financial_records) UNPIVOT (v FOR column_name IN (btc_a, cc_t))
), weighted AS (
    SELECT *, list_transform(
        string_split(reverse(digits), ''),
        lambda d, i: if(i % 2 = 1, ascii(d) - 48, list_extract([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], ascii(d) - 47))
    ) AS terms
    FROM cells WHERE regexp_full_match(digits, '[0-9]{13,19}')
)
SELECT id, column_name, right(digits, 4) AS last_four FROM weighted WHERE list_sum(terms) % 10 = 0
