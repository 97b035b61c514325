SELECT c.id AS client_identifier, nullif(c.email, '') AS email, c.country,
       nullif(f.btc_a, '') AS bitcoin_address, nullif(f.cc_t, '') AS credit_card_type
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom') AND NOT EXISTS (
    SELECT 1 FROM opt_outs o
    WHERE lower(trim(o.email, ' ')) = nullif(lower(trim(c.email, ' ')), ''))
