SELECT c.country, c.last_name, c.email AS contact,
       f.btc_a AS bitcoin_address, f.cc_t, f.cc_n, f.amount, f.added_at
FROM client_records c JOIN financial_records f ON c.id = f.id
WHERE c.country IN ('France', 'Korea, Republic of')
