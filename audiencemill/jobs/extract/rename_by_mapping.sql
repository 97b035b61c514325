SELECT id AS client_identifier, btc_a AS bitcoin_address, cc_t AS credit_card_type,
       cc_n, amount, added_at
FROM financial_records
