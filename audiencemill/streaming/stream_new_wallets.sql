SELECT DISTINCT id AS client_identifier, btc_a AS bitcoin_address
FROM financial_records JOIN client_records USING (id)
WHERE country IN ('Netherlands', 'United Kingdom') AND btc_a <> ''
