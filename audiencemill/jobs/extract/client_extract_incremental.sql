SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type,
       CASE WHEN c.signed_up_at < '2024-01-01' AND f.added_at < '2024-01-01' THEN 1
            WHEN c.signed_up_at < '2024-07-01' AND f.added_at < '2024-07-01' THEN 2
            ELSE 3 END AS run_no
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
