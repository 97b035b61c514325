SELECT email, country FROM client_records
