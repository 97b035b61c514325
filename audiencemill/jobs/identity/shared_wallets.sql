WITH records AS (
    SELECT id, btc_a FROM financial_records WHERE id IS NOT NULL AND btc_a <> ''
), countries AS (
    SELECT btc_a, count(DISTINCT country) AS country_count
    FROM records LEFT JOIN client_records USING (id) GROUP BY btc_a
)
SELECT btc_a AS bitcoin_address, count(DISTINCT id) AS client_count, min(id) AS first_id,
       count(*) AS record_count, country_count
FROM records JOIN countries USING (btc_a)
GROUP BY btc_a, country_count
HAVING client_count > 1
