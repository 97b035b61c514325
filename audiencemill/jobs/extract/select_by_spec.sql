SELECT id, email, country FROM client_records
