SELECT c.id AS client_identifier, c.email, c.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
