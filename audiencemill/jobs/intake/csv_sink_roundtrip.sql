SELECT id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(country, '') AS country, signed_up_at,
       nullif(notes, '') AS notes
FROM client_records
