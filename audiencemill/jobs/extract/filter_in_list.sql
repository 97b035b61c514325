SELECT * FROM client_records WHERE country IN ('Netherlands', 'United Kingdom')
