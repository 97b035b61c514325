WITH contact AS (
    SELECT * FROM client_records
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY signed_up_at DESC NULLS LAST, email NULLS LAST, country NULLS LAST) = 1
), payment AS (
    SELECT * FROM financial_records
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY added_at DESC NULLS LAST, btc_a NULLS LAST, cc_t NULLS LAST) = 1
)
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type, f.added_at
FROM contact c JOIN payment f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
