WITH erased AS (
    SELECT id FROM client_records
    WHERE id IS NOT NULL AND nullif(lower(trim(email, ' ')), '') IN (
        SELECT lower(trim(email, ' ')) FROM opt_outs WHERE reason = 'erase')
)
SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom') AND c.id NOT IN (SELECT id FROM erased)
