SELECT c.id AS client_identifier, c.email, a.country,
       f.btc_a AS bitcoin_address, f.cc_t AS credit_card_type
FROM client_records c
JOIN country_aliases a ON a.spelling = lower(trim(c.country, ' '))
JOIN financial_records f ON c.id = f.id
WHERE a.country IN (SELECT country FROM country_aliases WHERE spelling IN ('uk', 'netherlands'))
