SELECT id, first_name, last_name, email, country, signed_up_at, notes FROM client_records
