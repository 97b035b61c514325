WITH contact AS (
    SELECT id, list_sort(list_distinct(list(email))) AS emails
    FROM client_records WHERE country IN ('Netherlands', 'United Kingdom') GROUP BY id
), payment AS (
    SELECT id, list_sort(list_distinct(list(cc_t))) AS card_types,
           count(DISTINCT btc_a) AS wallet_count, count(*) AS record_count,
           CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
    FROM financial_records GROUP BY id
)
SELECT id AS client_identifier, emails, card_types, wallet_count, record_count, total_amount
FROM contact JOIN payment USING (id)
