SELECT c.id, c.email, c.country, f.btc_a, f.cc_t
FROM client_records c JOIN financial_records f ON c.id = f.id
