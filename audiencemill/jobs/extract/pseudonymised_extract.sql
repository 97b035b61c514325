SELECT sha256('demo-secret:' || c.id) AS client_token,
       sha256('demo-secret:' || nullif(lower(trim(c.email, ' ')), '')) AS email_token,
       sha256('demo-secret:' || nullif(f.btc_a, '')) AS wallet_token,
       c.country, f.cc_t AS credit_card_type
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('Netherlands', 'United Kingdom')
